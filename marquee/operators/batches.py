"""The per-batch inputs every load and report starts from.

* valid batch ratings: a batch's rating rows with user, movie and a real
  rating, one per (userId, movieId) -- the one with the greatest seq;
* batch catalogue: a batch's catalogue rows with a movie id, one per
  movieId -- the one with the greatest row_id;
* stored movies: the stored movie table, one row per movieId -- the one
  with the greatest vote count (nulls lowest), then the smallest title.

The first two are hash aggregations with ``max_by``: map-side partial
aggregation collapses repeated keys before the shuffle, so a hot key never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 250_000         # ratings in a partition, so that a task's memory doesn't grow with the table
VALID_RATING_COLUMNS = ["batch", "userId", "movieId", "rating", "ts", "seq"]


def in_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal keys in one partition, and more partitions the more rows there are.

    Groupings and joins on these keys, or on more columns, then take no further
    shuffle. The rows are counted first, which for a Parquet table only reads its footers.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // PART_ROWS)), *keys)


def valid_rating_rows(staged: DataFrame) -> DataFrame:
    """Rows with userId, movieId and rating set and rating not NaN."""
    return staged.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                        & F.col("rating").isNotNull() & ~F.isnan("rating"))


def valid_batch_ratings(staged: DataFrame) -> DataFrame:
    """Each batch's valid ratings, one row per key: the greatest seq.

    Columns: batch, userId, movieId, rating, ts, seq.
    """
    has_ts = "ts" in staged.columns
    aggs = [F.max_by("rating", "seq").alias("rating")]
    if has_ts:
        aggs.append(F.max_by("ts", "seq").alias("ts"))
    aggs.append(F.max("seq").alias("seq"))
    out = (valid_rating_rows(staged)
           .groupBy("batch", "userId", "movieId")
           .agg(*aggs))
    if not has_ts:
        out = out.withColumn("ts", F.lit(None).cast("timestamp"))
    return out.select(*VALID_RATING_COLUMNS)


def batch_catalogue(catalogue: DataFrame) -> DataFrame:
    """Each batch's catalogue, one row per movieId: the greatest row_id.

    Columns: batch, movieId, title, genre, row_id.
    """
    return (catalogue.where(F.col("movieId").isNotNull())
            .groupBy("batch", "movieId")
            .agg(F.max_by("title", "row_id").alias("title"),
                 F.max_by("genre", "row_id").alias("genre"),
                 F.max("row_id").alias("row_id")))


def stored_movies(movies: DataFrame) -> DataFrame:
    """The stored movie table with one row per non-null movieId.

    Keeps the row with the greatest vote_count (nulls lowest), then the
    smallest title; the remaining columns only make the pick deterministic.
    The movie table is a dimension, so a per-movie window is cheap.
    """
    order = [F.col("vote_count").desc_nulls_last(), F.col("title").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in movies.columns
              if c not in ("movieId", "vote_count", "title")]
    pick = Window.partitionBy("movieId").orderBy(*order)
    return (movies.where(F.col("movieId").isNotNull())
            .withColumn("_pick", F.row_number().over(pick))
            .where(F.col("_pick") == 1)
            .drop("_pick"))


def batch_movie_totals(batch_ratings: DataFrame) -> DataFrame:
    """Per (batch, movieId): vote_sum and vote_count of its ratings."""
    return (batch_ratings.groupBy("batch", "movieId")
            .agg(F.sum("rating").alias("vote_sum"),
                 F.count("rating").alias("vote_count")))


def one_batch(df: DataFrame, batch: int) -> DataFrame:
    return df.where(F.col("batch") == F.lit(batch))
