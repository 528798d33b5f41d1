"""Popularity and rating-distribution summaries in bounded memory.

* distinct raters per movie: an exact two-level aggregation (distinct
  (movie, user) pairs, then a count per movie). Each level is a hash
  aggregation that spills to disk, so no task holds more than its share,
  and the count is exact rather than estimated;
* median rating per movie: ``percentile_approx`` with a stated accuracy,
  whose per-group summary has a size bounded by the accuracy, not the
  number of ratings;
* most-rated movies: exact per-movie counts (partial aggregation keeps
  one row per movie and partition) and a top-k that moves k rows per
  partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.batches import valid_batch_ratings
from marquee.plans.sql_common import VALID_BATCH_RATINGS_CTE
from marquee.plans.stored import TOP_K
from marquee.sources import tables

# Rank accuracy of the median: its rank error is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, how many distinct users rated it (all batches, any rating)."""
    rows = tables.staged_ratings(spark, tables_dir).where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    pairs = rows.select("movieId", "userId").distinct()
    return pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters"))


APPROX_DISTINCT_RATERS_SQL = """
SELECT movieId, count(DISTINCT userId) AS raters FROM staged_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY movieId
"""


def approx_median_rating(spark: SparkSession, tables_dir: str,
                         accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Each movie's median rating over all batches, within a rank error of
    n / ``accuracy``; the rating count is exact."""
    r = valid_batch_ratings(tables.staged_ratings(spark, tables_dir))
    return (r.groupBy("movieId")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
                 F.count(F.lit(1)).alias("n_ratings")))


def approx_most_popular(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most-rated movies across all staged rows, repeats included."""
    rows = tables.staged_ratings(spark, tables_dir).where(
        F.col("movieId").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    counts = rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count"))
    order = [F.col("est_count").desc(), F.col("movieId").asc()]
    top = counts.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "movieId", "est_count").orderBy("rank"))


APPROX_MOST_POPULAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movieId) AS INTEGER) AS rank,
       movieId, count(*) AS est_count
FROM staged_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY movieId
QUALIFY rank <= {TOP_K}
"""

# Exact medians for checking the estimate: the lower and upper middle values.
EXACT_MEDIAN_BOUNDS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}
SELECT movieId, count(*) AS n_ratings, list(rating ORDER BY rating) AS ratings
FROM r GROUP BY movieId
"""
