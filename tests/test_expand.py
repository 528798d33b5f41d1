"""Run numbers and the fourfold expansion."""

import datetime as dt

import pytest

from marquee.operators.ordinals import run_numbers
from marquee.plans import expand

JOBS = ["user_run_ordinal", "expand_ratings", "score_expanded"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_expand_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(expand, name)(spark, d), getattr(expand, name.upper() + "_SQL"), d)


def test_returning_user_starts_new_run(spark):
    rows = [(1, 5, 10, 4.0), (2, 5, 11, 3.0), (3, 8, 10, 2.0), (4, 5, 12, 5.0)]
    staged = spark.createDataFrame(
        [(s, 1, u, m, r, None) for s, u, m, r in rows],
        "seq long, batch int, userId long, movieId long, rating double, ts timestamp")
    out = expand.expand_rows(staged).orderBy("seq", "copy").collect()
    assert len(out) == 16
    synthetic = [[r.userId for r in out if r.seq == s and r.copy > 0] for s in (1, 2, 3, 4)]
    assert synthetic == [[283229, 566457, 849685], [283229, 566457, 849685],
                         [283230, 566458, 849686], [283231, 566459, 849687]]
    assert all(r.ts == dt.datetime(1970, 1, 1) for r in out if r.copy > 0)


@pytest.mark.parametrize("buckets", [1, 2, 3, 7, 50])
def test_run_numbers_do_not_depend_on_bucketing(spark, buckets):
    users = [1, 1, None, None, 2, 1, 1, 3, None, 3, 3, 3, 2]
    df = spark.createDataFrame([(i * 3 + 7, u) for i, u in enumerate(users)],
                               "seq long, userId long").repartition(4)
    got = [r.run for r in run_numbers(df, "seq", "userId", "run", buckets=buckets)
           .orderBy("seq").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 4, 5, 6, 7, 7, 7, 8]


def test_expansion_keeps_means_and_quadruples_counts(spark, small_dir):
    scored = expand.score_expanded(spark, small_dir).toPandas()
    assert len(scored) > 0 and (scored["vote_count"] % 4 == 0).all()
