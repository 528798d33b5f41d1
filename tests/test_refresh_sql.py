"""The refresh jobs against their unrolled reference SQL."""

import pytest

from marquee.plans import refresh

JOBS = ["refresh_additive", "refresh_cached", "refresh_batch_mode", "refresh_recompute",
        "run_refresh", "refresh_and_rank", "movie_report", "prior_history",
        "compare_refresh_modes", "rerun_from_saved"]
SQL = {"refresh_cached": "REFRESH_ADDITIVE_SQL", "rerun_from_saved": "REFRESH_ADDITIVE_SQL"}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_refresh_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    sql = getattr(refresh, SQL.get(name, name.upper() + "_SQL"))
    matches_sql(getattr(refresh, name)(spark, d), sql, d)
