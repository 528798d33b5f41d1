"""Streaming queries against their reference SQL and the batch refresh."""

import pytest

from marquee.plans import refresh
from marquee.streaming import queries

SQL_JOBS = ["streaming_vote_totals", "streaming_ratings_over_time", "streaming_clean_ratings",
            "streaming_dedup_ratings"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_streaming_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(queries, name)(spark, d), getattr(queries, name.upper() + "_SQL"), d)


def test_streaming_refresh_equals_batch_refresh(spark, small_dir):
    streamed = queries.streaming_refresh(spark, small_dir)
    batch = refresh.refresh_additive(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
