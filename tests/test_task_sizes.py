"""What jobs shuffle, and how much of a table one task holds."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import batches, upserts
from marquee.plans import batch_stats, models, quality, refresh


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """A few made-up tables of two batches, with some repeated ratings."""
    staged = spark.range(600).selectExpr(
        "id AS seq", "cast(1 + id % 2 AS int) AS batch", "id % 40 AS userId", "id % 14 AS movieId",
        "1.0D + id % 5 AS rating", "timestamp_seconds(id * 86400) AS ts")
    movies = spark.range(12).selectExpr("id AS movieId", "concat('Film ', id) AS title", "'Drama' AS genre")
    for name, table in {
            "staged_ratings": staged,
            "rating_state": staged.where("seq < 50").select("userId", "movieId", "rating"),
            "catalogue_rows": movies.selectExpr("movieId AS row_id", "cast(1 + movieId % 2 AS int) AS batch", "*"),
            "movie_state": movies.selectExpr("*", "3.0D AS vote_average", "2L AS vote_count",
                                             "6.0D AS vote_sum", "3.0D AS weighted_rating")}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_half_steps_leave_the_observations_in_place(spark, no_broadcasts):
    obs = spark.range(100).select(F.col("id").alias("userId"), (F.col("id") % 7).alias("movieId"),
                                  F.lit(3.0).alias("rating"), F.lit(2.5).alias("mu"))
    biases = spark.range(7).select(F.col("id").alias("movieId"), F.lit(0.1).alias("bias"))
    held = batches.in_parts(obs, "movieId").persist()
    held.count()
    step = models._half_step(held, biases, "movieId", "userId", 1.0)
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 2               # the biases and the sums
    assert {round(r.bias, 9) for r in step.collect()} == {0.2}


def test_ratings_to_predict_are_shuffled_once_for_batches_and_users(spark, folder, monkeypatch, no_broadcasts):
    fit = (spark.createDataFrame([(1, 0.1)], "userId long, bias double"),
           spark.createDataFrame([(1, 0.1)], "movieId long, bias double"), 3.0)
    monkeypatch.setattr(models, "fit_baseline_biases", lambda *_: fit)
    # The ratings by user and by movie, both tables of biases, and the sums per batch.
    assert shuffles(models.bias_prediction_error(spark, folder)) == 5


@pytest.mark.parametrize("job", [quality.duplicate_rating_keys, batch_stats.rater_activity])
def test_tasks_hold_a_bounded_number_of_ratings(spark, folder, monkeypatch, job):
    monkeypatch.setattr(batches, "PART_ROWS", 20)
    found = job(spark, folder)
    assert shuffles(found) == 1
    assert found.rdd.getNumPartitions() >= 30


def test_large_upserts_shuffle_both_sides_once(spark, no_broadcasts):
    schema = "userId long, movieId long, rating double"
    old = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (2, 1, 3.0), (None, 1, 4.0)], schema)
    new = spark.createDataFrame([(1, 1, 5.0), (3, 1, None), (None, 1, 2.5)], schema)
    once = upserts.upsert_ratings(old, new, large=True)
    assert shuffles(once) == 2
    want = [(1, 1, 5.0), (1, 1, 5.0), (2, 1, 3.0), (3, 1, None), (None, 1, 2.5), (None, 1, 4.0)]
    for table in (once, upserts.upsert_ratings(old, new)):
        assert sorted(map(tuple, table.collect()), key=str) == want


def test_compared_modes_share_the_prepared_batches(spark, folder, monkeypatch):
    calls, prepare = [], refresh.prepare_batches
    monkeypatch.setattr(refresh, "prepare_batches", lambda *a: calls.append(a) or prepare(*a))
    assert refresh.compare_refresh_modes(spark, folder).count()
    assert len(calls) == 1
