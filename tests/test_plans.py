"""Physical-plan properties of the jobs."""

import re

from marquee.operators.batches import one_batch, valid_batch_ratings
from marquee.plans import batch_stats, expand, stored
from marquee.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flagship_is_a_top_k(spark, small_dir):
    plan = _plan(stored.top_movies(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_builtin_scores_stay_in_the_jvm(spark, small_dir):
    for df in (batch_stats.score_batch(spark, small_dir),
               stored.rescore_stored_movies(spark, small_dir)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_udf_mode_uses_arrow_batches(spark, small_dir):
    plan = _plan(batch_stats.weighted_rating_udf(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_batch_filter_and_columns_reach_the_scan(spark, small_dir):
    df = one_batch(valid_batch_ratings(tables.staged_ratings(spark, small_dir)), 3).select(
        "movieId", "rating")
    plan = _plan(df)
    assert "EqualTo(batch,3)" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    columns = {c.split(":")[0] for c in read_schema.split(",")}
    assert columns == {"seq", "batch", "userId", "movieId", "rating"}


def test_per_movie_totals_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(batch_stats.vote_totals(spark, small_dir))
    assert "partial_sum" in plan and "partial_max_by" in plan


def test_run_numbers_window_over_ratings_is_partitioned(spark, small_dir):
    plan = _optimized(expand.user_run_ordinal(spark, small_dir))
    assert re.search(r"lag\(userId[^\n]*windowspecdefinition\(_bucket", plan)
    assert not re.search(r"lag\(userId[^\n]*windowspecdefinition\(seq", plan)
