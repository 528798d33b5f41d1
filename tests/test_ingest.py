"""Cleaning raw text: reference SQL on the test tables, and hand-built dirty lines."""

import datetime as dt

import pytest

from marquee.operators import cleaning
from marquee.plans import ingest

JOBS = ["scan_text", "drop_headers", "strip_line", "split_fields", "project_rating_fields",
        "project_movie_fields", "movie_title_field", "clean_ratings", "clean_movies",
        "rejected_rating_lines", "rejected_movie_lines", "convert_ratings_to_text"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_ingest_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(ingest, name)(spark, d), getattr(ingest, name.upper() + "_SQL"), d,
                sort_by=["line_id"] if name != "drop_headers" else ["source", "line_id"])


def _lines(spark, texts):
    rows = [(i, 1, "ratings/batch=01/test.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, batch int, file string, line_no int, "
                                       "line string")


def test_dirty_rating_lines(spark):
    texts = ["userId,movieId,rating,timestamp",
             "1,10,4.5,1000000000",
             "\t2,10,3.0\t",
             "3,10,good,0",
             "4,10,NaN,0",
             "5,10",
             "",
             " \t ",
             "﻿userId,movieId,rating",
             "u7,10,4.0",
             "8,10,4.",
             "9,10,-1,12,extra",
             "10,11,+.5,x",
             "11,12,1e3,0",
             "12,13,Infinity,0",
             "99999999999999999999,10,4.0"]
    parsed = cleaning.parse_rating_lines(_lines(spark, texts))
    status = {r.line_id: r.status for r in parsed.select("line_id", "status").collect()}
    assert status == {0: "header", 1: "ok", 2: "ok", 3: "bad_rating", 4: "bad_rating",
                      5: "short", 6: "blank", 7: "blank", 8: "bad_user", 9: "bad_user",
                      10: "ok", 11: "ok", 12: "ok", 13: "bad_rating", 14: "bad_rating",
                      15: "bad_user"}
    ok = {r.line_id: r for r in cleaning.accepted_ratings(parsed).collect()}
    assert (ok[1].userId, ok[1].movieId, ok[1].rating) == (1, 10, 4.5)
    assert ok[1].ts == dt.datetime(2001, 9, 9, 1, 46, 40)
    assert ok[2].ts is None and ok[2].rating == 3.0
    assert ok[10].rating == 4.0
    assert (ok[11].rating, ok[11].ts) == (-1.0, dt.datetime(1970, 1, 1, 0, 0, 12))
    assert ok[12].rating == 0.5 and ok[12].ts is None


def _movie_lines(spark, texts):
    rows = [(i, 1, "movies/batch=01/movies.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, batch int, file string, line_no int, "
                                       "line string")


def test_dirty_catalogue_lines(spark):
    texts = ["movieId,title,genres",
             '1,"Harbor, The (1999)",Drama',
             "2,Salt, Sand (2005),Western",
             '3,"The ""Big"" One (2001)",Comedy',
             "7,Drama",
             "7",
             "",
             '8,"",Drama',
             "x9,Title,Drama",
             '10,",Horror',
             "  11,Déjà Vu (2004),(none)\r"]
    parsed = cleaning.parse_movie_lines(_movie_lines(spark, texts))
    got = {r.line_id: r for r in parsed.collect()}
    assert [got[i].status for i in range(len(texts))] == [
        "header", "ok", "ok", "ok", "short", "short", "blank", "empty_title", "bad_id",
        "ok", "ok"]
    assert got[1].title == "Harbor, The (1999)" and got[1].genre == "Drama"
    assert got[2].title == "Salt, Sand (2005)" and got[2].genre == "Western"
    assert got[3].title == 'The "Big" One (2001)'
    assert got[9].title == '"'
    assert got[10].title == "Déjà Vu (2004)" and got[10].genre == "(none)"


def test_clean_ratings_writes_records_and_quarantine(spark, mid_dir, tmp_path):
    from marquee.sources import tables
    lines = tables.rating_lines(spark, mid_dir)
    out = str(tmp_path / "clean")
    accepted = ingest.clean_rating_lines(spark, lines, out)
    quarantine = ingest.read_quarantine(spark, out)
    skipped = (cleaning.parse_rating_lines(lines)
               .where("status in ('blank', 'header')").count())
    assert accepted.count() + quarantine.count() + skipped == lines.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= set(
        cleaning.RATING_REJECT_REASONS)


def test_cleaning_needs_no_shuffle(spark, mid_dir):
    from marquee.sources import tables
    parsed = cleaning.parse_rating_lines(tables.rating_lines(spark, mid_dir))
    plan = cleaning.accepted_ratings(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan
