"""Growing the staged ratings fourfold for load tests.

Each staged row is kept (copy 0) and copied three times with a synthetic
user: the row's run number (runs of consecutive rows by one user, in seq
order) plus stride times the copy number, at time zero. Per-movie means
stay unchanged while every count quadruples.

Run numbers need a total order over all rows. They are computed in
parallel over seq ranges and stitched with a small per-range summary, so
no window ever runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.operators.ordinals import run_numbers
from marquee.plans.batch_stats import score_each_batch
from marquee.session import fresh_work_dir
from marquee.sources import tables

# Smallest stride between synthetic user ids of consecutive copies.
MIN_STRIDE = 283228
COPIES = 3
EXPANDED_COLUMNS = ["seq", "copy", "batch", "userId", "movieId", "rating", "ts"]


def user_runs(staged: DataFrame) -> DataFrame:
    """Each staged row with the number of its user run, in seq order."""
    return run_numbers(staged, "seq", "userId", "run")


def user_run_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the runs of consecutive rows by one user in staged file order."""
    return user_runs(tables.staged_ratings(spark, tables_dir)).select("seq", "userId", "run")


USER_RUN_ORDINAL_SQL = """
WITH o AS (
  SELECT seq, userId,
         CASE WHEN row_number() OVER (ORDER BY seq) = 1
                   OR lag(userId) OVER (ORDER BY seq) IS DISTINCT FROM userId
              THEN 1 ELSE 0 END AS start
  FROM staged_ratings)
SELECT seq, userId, CAST(sum(start) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS run
FROM o
"""


def expand_rows(staged: DataFrame, copies: int = COPIES, min_stride: int = MIN_STRIDE
                ) -> DataFrame:
    """Copy 0 (the row unchanged) and ``copies`` synthetic copies of each row.

    The stride is the largest of ``min_stride``, the greatest user id and
    the number of runs, so synthetic ids never collide with each other.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    runs = user_runs(staged)
    stride = F.greatest(F.lit(min_stride).cast("long"),
                        F.coalesce(staged.agg(F.max("userId")).scalar(), F.lit(0)),
                        F.coalesce(runs.agg(F.max("run")).scalar(), F.lit(0)))
    exploded = runs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
    synthetic = F.col("copy") > 0
    return exploded.select(
        "seq", "copy", "batch",
        F.when(synthetic, F.col("run") + stride * F.col("copy").cast("long"))
        .otherwise(F.col("userId")).alias("userId"),
        "movieId", "rating",
        F.when(synthetic, F.timestamp_seconds(F.lit(0))).otherwise(F.col("ts")).alias("ts"))


def expand_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged ratings grown fourfold, written as a new ratings dataset."""
    out = f"{fresh_work_dir(spark, 'expanded')}/ratings"
    expand_rows(tables.staged_ratings(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select(*EXPANDED_COLUMNS)


EXPAND_RATINGS_SQL = f"""
WITH o AS (
  SELECT *,
         CASE WHEN row_number() OVER (ORDER BY seq) = 1
                   OR lag(userId) OVER (ORDER BY seq) IS DISTINCT FROM userId
              THEN 1 ELSE 0 END AS start
  FROM staged_ratings),
runs AS (SELECT *, sum(start) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM o),
stride AS (SELECT greatest({MIN_STRIDE}, coalesce(max(userId), 0), max(run)) AS s FROM runs)
SELECT seq, CAST(c.copy AS INTEGER) AS copy, batch,
       CASE WHEN c.copy = 0 THEN userId ELSE CAST(run + stride.s * c.copy AS BIGINT) END
         AS userId,
       movieId, rating,
       CASE WHEN c.copy = 0 THEN ts ELSE to_timestamp(0) END AS ts
FROM runs, stride, (SELECT range AS copy FROM range(4)) c
"""


def score_expanded(spark: SparkSession, tables_dir: str,
                   m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Score each batch of the fourfold expanded ratings (a load test).

    Every expanded row with a movie and a real rating counts, repeats
    included; counts quadruple and means stay put. Scores don't depend on
    users, so the copies get no synthetic ones and no run is numbered.
    """
    copy = F.explode(F.sequence(F.lit(0), F.lit(COPIES)))
    expanded = tables.staged_ratings(spark, tables_dir).withColumn("copy", copy)
    rows = expanded.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()
                          & ~F.isnan("rating"))
    return score_each_batch(rows, m)


SCORE_EXPANDED_SQL = """
WITH x AS (
  SELECT batch, movieId, rating FROM staged_ratings, range(4)
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
means AS (SELECT batch, movieId, count(*) AS vote_count, avg(rating) AS vote_average
          FROM x GROUP BY batch, movieId),
priors AS (SELECT batch, avg(vote_average) AS c FROM means GROUP BY batch)
SELECT batch, movieId, vote_count, vote_average,
       (vote_count * vote_average + 1000 * c) / (vote_count + 1000) AS weighted_rating
FROM means JOIN priors USING (batch)
"""
