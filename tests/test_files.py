"""File sources and sinks, each written and read back in a fresh folder."""

import os

from marquee.operators import cleaning
from marquee.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_text_lines_keep_everything_and_carry_the_batch(spark, tmp_path):
    root = tmp_path / "ratings"
    _write(str(root / "batch=02" / "a.csv"),
           "userId,movieId,rating,timestamp\n 1,10,4.5,0 \n\n2,11,3.0\n")
    _write(str(root / "batch=03" / "b.csv"), "3,12,1.0\n")
    lines = files.read_text_lines(spark, str(root)).orderBy("line_id").collect()
    assert [r.line for r in lines] == ["userId,movieId,rating,timestamp", " 1,10,4.5,0 ",
                                       "", "2,11,3.0", "3,12,1.0"]
    assert [(r.line_id, r.batch, r.line_no) for r in lines] == [
        (0, 2, 1), (1, 2, 2), (2, 2, 3), (3, 2, 4), (4, 3, 1)]
    parsed = cleaning.parse_rating_lines(files.read_text_lines(spark, str(root)))
    ok = sorted((r.userId, r.movieId, r.rating)
                for r in cleaning.accepted_ratings(parsed).collect())
    assert ok == [(1, 10, 4.5), (2, 11, 3.0), (3, 12, 1.0)]


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    path = str(tmp_path / "big" / "batch=01" / "big.csv")
    _write(path, "".join(f"{i},1,{i % 5 + 0.5}\n" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = files.read_text_lines(spark, str(tmp_path / "big"))
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.select("line_id", "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in rows) == list(range(1, 20001))
    assert all(r.line.startswith(f"{r.line_no - 1},") and r.line_id == r.line_no - 1
               for r in rows)


def test_ratings_csv_round_trip(spark, tmp_path):
    rows = [(1, 10, 4.5), (2, 11, 0.5)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    path = str(tmp_path / "ratings_csv")
    files.write_ratings_csv(df, path)
    back = files.read_ratings_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_bad_numbers_read_as_null(spark, tmp_path):
    path = str(tmp_path / "bad" / "part.csv")
    _write(path, "1,10,good\n2,x,3.0\n")
    rows = sorted(files.read_ratings_csv(spark, path).collect(), key=lambda r: r.userId)
    assert rows[0].rating is None and rows[1].movieId is None


def test_movies_csv_round_trip_keeps_commas_and_quotes(spark, tmp_path):
    rows = [(1, "Harbor, The (1999)", "Drama"), (3, 'The "Big" One (2001)', "Comedy"),
            (4, "Déjà Vu", "(none)")]
    df = spark.createDataFrame(rows, "movieId long, title string, genre string")
    path = str(tmp_path / "movies_csv")
    files.write_movies_csv(df, path)
    back = files.read_movies_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_text_records_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("5,10,NaN",), ("1,2,3",)], "record string")
    path = str(tmp_path / "records")
    files.write_text_records(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1,2,3", "5,10,NaN"]


def test_pipeline_from_raw_files(spark, tmp_path):
    from marquee.plans import refresh
    ratings = tmp_path / "in" / "ratings"
    movies = tmp_path / "in" / "movies"
    _write(str(ratings / "batch=01" / "part-0.csv"),
           "userId,movieId,rating,timestamp\n1,1,5.0,0\n2,1,4.0,0\n3,1,3.0,0\n1,2,2.0,0\n"
           "2,4,5.0,0\n1,5,3.0,0\n3,9,1.0,0\nbad line\n")
    _write(str(movies / "batch=01" / "movies.csv"),
           "movieId,title,genres\n1,One,Drama\n2,Two,Drama\n3,Three,Drama\n4,Four,Drama\n"
           "5,Five,Drama\n")
    store_root = str(tmp_path / "store")
    from marquee.sources.store import TableStore
    TableStore(spark, store_root).create_if_absent("additive")
    out = {r.movieId: r for r in refresh.load_raw_files(
        spark, str(ratings), str(movies), store_root).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert out[1].vote_count == 3 and abs(out[1].weighted_rating - 3.002991) < 1e-6
    assert out[3].vote_count is None
