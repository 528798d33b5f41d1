"""Loads from staged and plain files, and streams whose batches have several files."""

import math

import pytest

from marquee.functions.text import parse_finite_decimal, parse_long
from marquee.plans import refresh, stored
from marquee.plans.file_loads import load_plain_files, scan_movies_csv, scan_ratings_csv
from marquee.sources import tables
from marquee.sources.files import read_movies_csv, read_ratings_csv
from marquee.sources.store import TableStore
from marquee.streaming import jobs


def test_numbers_end_where_the_field_ends(spark):
    rows = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("-7",), ("4.",), ("4.5\r",)],
                                 "t string")
    got = rows.select(parse_long("t"), parse_finite_decimal("t")).collect()
    assert [tuple(r) for r in got] == [(5, 5.0), (None, None), (None, None), (-7, -7.0),
                                       (None, 4.0), (None, None)]


def test_prior_counts_only_movies_with_a_mean(spark):
    movies = spark.createDataFrame([(2, 8.0), (1, 2.0), (3, None), (0, 0.0)],
                                   "vote_count long, vote_sum double")
    assert tuple(stored.stored_prior(movies).first()) == (3.0, 2)


def test_staged_csv_fields_parse_one_by_one(spark, tmp_path):
    # Lines made up for this test, with the faults that staged files hold.
    (tmp_path / "r.csv").write_text("1,2,4.5\nx,2,NaN\n3,4,1e3\n5,6,\n")
    (tmp_path / "m.csv").write_text('1,"A ""B"", C",Drama\nx,Plain,None\n')
    ratings = read_ratings_csv(spark, str(tmp_path / "r.csv")).collect()
    assert [(r.userId, r.movieId) for r in ratings] == [(1, 2), (None, 2), (3, 4), (5, 6)]
    assert ratings[0].rating == 4.5 and math.isnan(ratings[1].rating)
    assert ratings[2].rating is None and ratings[3].rating is None
    assert [tuple(r) for r in read_movies_csv(spark, str(tmp_path / "m.csv")).collect()] == [
        (1, 'A "B", C', "Drama"), (None, "Plain", "None")]


def test_staged_scans_keep_every_record(spark, small_dir):
    assert scan_ratings_csv(spark, small_dir).count() > 0
    assert scan_movies_csv(spark, small_dir).where("title is not null").count() > 0


def test_plain_files_become_one_new_batch(spark, small_dir, tmp_path):
    # Files made up for this test; their paths name no batch.
    (tmp_path / "ratings.txt").write_text("userId,movieId,rating\n1,10,4\n2,10,5\n1,11,3\n")
    (tmp_path / "movies.txt").write_text("movieId,title,genres\n10,Ten,Drama\n11,Eleven,(none)\n")
    store = str(tmp_path / "store")
    files = str(tmp_path / "ratings.txt"), str(tmp_path / "movies.txt")
    got = {r.movieId: r for r in refresh.load_raw_files(spark, *files, store).collect()}
    assert (got[10].vote_count, got[10].vote_sum, got[11].vote_count) == (2, 9.0, 1)
    again = {r.movieId: r for r in refresh.load_raw_files(spark, *files, store).collect()}
    assert again[10].vote_count == 4 and TableStore(spark, store).last_batch() == 2
    assert load_plain_files(spark, small_dir).where("vote_count > 0").count() > 0


@pytest.mark.parametrize("files", [2, 5])
def test_streams_do_not_depend_on_files_per_batch(spark, small_dir, tmp_path, files):
    staged = tables.staged_ratings(spark, small_dir)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(tables.table_path(small_dir, "movie_state"),
                 tables.table_path(small_dir, "rating_state"), batch=0, note="adopt")
    catalogue = tables.catalogue_rows(spark, small_dir)
    one = str(tmp_path / "one-file")
    for batch in range(1, 4):
        part = staged.where(f"batch = {batch}")
        part.repartition(files).write.mode("append").parquet(landing)
        part.coalesce(1).write.mode("append").parquet(one)
        movies = jobs.stream_refresh(spark, landing, catalogue, store, str(tmp_path / "refresh"))
    want = refresh.load_batches(refresh.start_store(spark, small_dir, "expected"),
                                staged.where("batch <= 3"), catalogue, batches=[1, 2, 3])
    columns = ["movieId", "vote_count"]
    assert movies.select(columns).exceptAll(want.select(columns)).count() == 0
    months = [jobs.stream_ratings_over_time(spark, where, str(tmp_path / f"months-{n}"))
              .select("movieId", "month_start", "n_ratings") for n, where in enumerate((landing, one))]
    assert months[0].exceptAll(months[1]).count() == months[1].exceptAll(months[0]).count() == 0
    staged.where("batch = 2").write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="already applied"):
        jobs.stream_refresh(spark, landing, catalogue, store, str(tmp_path / "refresh"))
