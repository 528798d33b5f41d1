"""Stored tables replayed as streams: each batch lands, then the job picks it up.

Replaying history this way gives the state a stream would have reached, for
a first start or after a change of the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import CLEAN_RATINGS_SQL
from marquee.plans.refresh import start_store
from marquee.session import fresh_work_dir
from marquee.sources import tables
from marquee.streaming import jobs


def replay(table: DataFrame, landing: str, job: Callable[[], DataFrame]) -> DataFrame:
    """Write each batch of ``table`` to ``landing`` and run ``job`` on it, in order.

    Spark writes a batch as however many files it takes; the job sees all of
    them together. Returns the result after the last batch.
    """
    result = None
    for (batch,) in table.select("batch").distinct().orderBy("batch").collect():
        table.where(F.col("batch").eqNullSafe(F.lit(batch))).write.mode("append").parquet(landing)
        result = job()
    if result is None:
        table.limit(0).write.mode("append").parquet(landing)
        result = job()
    return result


def streaming_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-totals")
    landing = f"{work}/landing"
    return replay(tables.staged_ratings(spark, tables_dir), landing,
                  lambda: jobs.stream_vote_totals(spark, landing, work))


STREAMING_VOTE_TOTALS_SQL = """
SELECT movieId, sum(rating) AS vote_sum, count(*) AS vote_count, avg(rating) AS vote_average
FROM staged_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY movieId
"""


def streaming_ratings_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-monthly")
    landing = f"{work}/landing"
    return replay(tables.staged_ratings(spark, tables_dir), landing,
                  lambda: jobs.stream_ratings_over_time(spark, landing, work))


STREAMING_RATINGS_OVER_TIME_SQL = """
WITH v AS (
  SELECT * FROM staged_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND ts IS NOT NULL),
per_batch AS (SELECT batch, max(ts) AS max_ts FROM v GROUP BY batch),
marks AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING
                                                         AND 1 PRECEDING) AS latest
          FROM per_batch),
kept AS (SELECT v.* FROM v JOIN marks USING (batch)
         WHERE marks.latest IS NULL OR v.ts >= marks.latest - INTERVAL 30 DAY)
SELECT movieId, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS month_start,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM kept GROUP BY ALL
"""


def streaming_clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-clean")
    landing = f"{work}/landing"
    return replay(tables.rating_lines(spark, tables_dir), landing,
                  lambda: jobs.stream_clean_ratings(spark, landing, work))


STREAMING_CLEAN_RATINGS_SQL = CLEAN_RATINGS_SQL


def streaming_dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-dedup")
    landing = f"{work}/landing"
    return replay(tables.staged_ratings(spark, tables_dir), landing,
                  lambda: jobs.stream_dedup_ratings(spark, landing, work))


STREAMING_DEDUP_RATINGS_SQL = """
SELECT seq, batch, userId, movieId, rating, ts FROM staged_ratings
QUALIFY row_number() OVER (PARTITION BY batch, userId, movieId, rating, ts ORDER BY seq) = 1
"""


def streaming_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = start_store(spark, tables_dir, "stream-refresh")
    landing, catalogue = f"{store.root}/landing", tables.catalogue_rows(spark, tables_dir)
    return replay(tables.staged_ratings(spark, tables_dir), landing, lambda: jobs.stream_refresh(
        spark, landing, catalogue, store, f"{store.root}/stream"))
