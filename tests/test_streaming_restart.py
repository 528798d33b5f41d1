"""Streaming jobs stopped and restarted count nothing twice and skip nothing."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee.operators.batches import valid_rating_rows
from marquee.plans import ingest, refresh
from marquee.sources import tables
from marquee.sources.store import TableStore
from marquee.streaming import jobs


def _land(tables_dir, landing, batches):
    """Write the given staged batches as arriving files, in batch order."""
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(f"{tables_dir}/staged_ratings.parquet")
    for b in batches:
        part = table.filter(pc.equal(table.column("batch"), b)).sort_by("seq")
        path = os.path.join(landing, f"batch-{b:02d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_vote_totals_resume_after_stop(spark, small_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(small_dir, landing, [1, 2, 3])
    jobs.stream_vote_totals(spark, landing, work)
    _land(small_dir, landing, [4, 5, 6])
    got = jobs.stream_vote_totals(spark, landing, work)
    expected = (valid_rating_rows(tables.staged_ratings(spark, small_dir))
                .groupBy("movieId")
                .agg(F.sum("rating").alias("vote_sum"), F.count("rating").alias("vote_count"))
                .withColumn("vote_average", F.col("vote_sum") / F.col("vote_count")))
    assert _same(got.select("movieId", "vote_count"), expected.select("movieId", "vote_count"))
    sums = got.join(expected.withColumnRenamed("vote_sum", "_e"), "movieId")
    assert sums.where(F.abs(F.col("vote_sum") - F.col("_e")) > 1e-9).count() == 0


def test_dedup_resumes_after_stop(spark, small_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(small_dir, landing, [1, 2])
    first = jobs.stream_dedup_ratings(spark, landing, work).count()
    _land(small_dir, landing, [3, 4, 5, 6])
    got = jobs.stream_dedup_ratings(spark, landing, work)
    staged = tables.staged_ratings(spark, small_dir)
    key = ["batch", "userId", "movieId", "rating", "ts"]
    expected = staged.groupBy(*key).agg(F.min("seq").alias("seq")).select("seq", *key)
    assert 0 < first < got.count()
    assert _same(got, expected)


def test_refresh_stream_resumes_after_stop(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(tables.table_path(small_dir, "movie_state"),
                 tables.table_path(small_dir, "rating_state"), batch=0, note="adopt")
    catalogue = tables.catalogue_rows(spark, small_dir)
    _land(small_dir, landing, [1, 2, 3])
    jobs.stream_refresh(spark, landing, catalogue, store, str(tmp_path / "stream"))
    assert store.last_batch() == 3
    _land(small_dir, landing, [4, 5, 6])
    got = jobs.stream_refresh(spark, landing, catalogue, store, str(tmp_path / "stream"))
    assert store.last_batch() == 6
    assert _same(got, refresh.refresh_additive(spark, small_dir))


def _land_files(tables_dir, landing, files, first=0):
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(f"{tables_dir}/rating_lines.parquet")
    for n, name in enumerate(files, start=first):
        part = table.filter(pc.equal(table.column("file"), name)).sort_by("line_no")
        path = os.path.join(landing, f"part-{n:05d}.parquet")
        pq.write_table(part, path)


def test_cleaning_stream_writes_each_line_once_across_restarts(spark, small_dir, tmp_path):
    names = sorted({r.file for r in tables.rating_lines(spark, small_dir)
                    .select("file").distinct().collect()})
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    half = len(names) // 2
    _land_files(small_dir, landing, names[:half])
    jobs.stream_clean_ratings(spark, landing, work, files_per_trigger=2)
    _land_files(small_dir, landing, names[half:], first=half)
    got = jobs.stream_clean_ratings(spark, landing, work, files_per_trigger=2)
    expected = ingest.clean_ratings(spark, small_dir)
    assert got.count() == got.select("line_id").distinct().count()
    assert _same(got, expected)
