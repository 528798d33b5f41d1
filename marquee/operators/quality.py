"""Row classification of staged ratings before a load.

Each staged row gets the first reason that applies, in this order:
null_user, null_movie, null_rating, nan_rating, superseded (a valid row of
the same batch and key has a greater seq), else kept. Rows that are not
kept go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.batches import valid_rating_rows

# Reasons a staged rating row gets, in the order they are tested.
STAGED_REASONS = ["null_user", "null_movie", "null_rating", "nan_rating",
                  "superseded", "kept"]
KEY = ["batch", "userId", "movieId"]


def invalid_reason() -> Column:
    """The first failing validity check of a staged row, or null if valid."""
    return (F.when(F.col("userId").isNull(), "null_user")
            .when(F.col("movieId").isNull(), "null_movie")
            .when(F.col("rating").isNull(), "null_rating")
            .when(F.isnan("rating"), "nan_rating"))


def classify_staged_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with a ``reason`` column.

    Only keys with several valid rows are joined back. They are few as a
    rule, so that Spark broadcasts them and the staged rows stay in place.
    """
    last = (valid_rating_rows(staged).groupBy(*KEY)
            .agg(F.max("seq").alias("_last_seq"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))
    joined = staged.join(last, KEY, "left")
    reason = F.coalesce(invalid_reason(),
                        F.when(F.col("seq") < F.col("_last_seq"), "superseded"),
                        F.lit("kept"))
    return joined.withColumn("reason", reason).drop("_last_seq")


def reason_counts(staged: DataFrame, not_kept: DataFrame) -> DataFrame:
    """Per batch and reason, the number of staged rows, zeros included.

    ``not_kept`` holds the classified rows that a load leaves out; all others are kept.
    """
    dropped = STAGED_REASONS[:-1]
    counts = not_kept.groupBy("batch").agg(*[
        F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in dropped])
    every = staged.groupBy("batch").agg(F.count(F.lit(1)).alias("kept"))
    wide = every.join(counts, "batch", "left").select("batch", "kept", *[
        F.coalesce(r, F.lit(0)).cast("long").alias(r) for r in dropped])
    wide = wide.withColumn("kept", F.expr(f"kept - ({' + '.join(dropped)})"))
    return wide.unpivot("batch", STAGED_REASONS, "reason", "rows")
