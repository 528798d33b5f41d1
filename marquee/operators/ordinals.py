"""Row numbers and run numbers over a total order, without a global window.

A window with no partition key runs in one task. Instead the rows are
split into ordered buckets, numbered inside each bucket in parallel, and
shifted by the prefix sums of a per-bucket summary. The summary has one
row per bucket, so its size is bounded by the bucket count, not the data,
and it is safe to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

# Keys a bucket spans at most, so that a bucket's sort fits in one task.
BUCKET_KEYS = 1_000_000


def _bucket_width(df: DataFrame, key: str, buckets: int) -> tuple[int, int]:
    """Minimum key and width so that [min, max] splits into ``buckets`` or more."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return 0, 1
    return int(lo), max(1, min(BUCKET_KEYS, math.ceil((int(hi) - int(lo) + 1) / buckets)))


def sorted_row_numbers(df: DataFrame, order: list[Column], name: str = "rank"
                       ) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (a total order).

    The rows are range-partitioned and sorted by ``order``, tagged with
    their partition and position, and checkpointed to the shared folder so
    that the per-partition counts and the rows come from the same
    partitioning even if a task is re-run. Offsets are a broadcast of one
    row per partition.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset",
                                F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")),
                        "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_part", "_pos", "_first", "_offset"))


def sorted_prefix_sums(df: DataFrame, order: list[Column], weight: str, name: str
                       ) -> DataFrame:
    """Add ``name`` = running sum of ``weight`` following ``order``, inclusive.

    Same scheme as ``sorted_row_numbers``: sums run within each range
    partition and are shifted by a broadcast of per-partition totals.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    within = (Window.partitionBy("_part").orderBy("_pos")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = tagged.withColumn("_local", F.sum(weight).over(within))
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset",
                                F.coalesce(F.sum("_total").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_pos", "_local", "_offset"))


def rank_descending(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly greater ``value``.

    Ties share a rank and a null value gets a null rank. Ranks are computed
    over the distinct values with their counts, then joined back by value.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = sorted_prefix_sums(counts, [F.col(value).desc()], "_n", "_upto")
    ranks = ranked.select(value, (F.col("_upto") - F.col("_n") + 1).alias(name))
    return df.join(ranks, value, "left")


def run_numbers(df: DataFrame, order_key: str, group_key: str, name: str = "run",
                buckets: int | None = None) -> DataFrame:
    """Number maximal runs of equal ``group_key`` in ``order_key`` order.

    A run is a stretch of consecutive rows with the same value, null
    counting as one value; a value that comes back later starts a new run.
    ``order_key`` must be a unique integer column. Rows are bucketed by
    ranges of ``order_key``, runs are numbered within each bucket, and a
    summary per bucket (first value, last value, run count) is prefix-summed
    to shift them, subtracting one where a run crosses a bucket boundary.
    The result does not depend on how the input is stored or split.
    """
    spark = df.sparkSession
    if buckets is None:
        parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(1, 4 * parallelism)
    lo, width = _bucket_width(df, order_key, buckets)
    bucketed = df.withColumn("_bucket", F.floor((F.col(order_key) - F.lit(lo))
                                                / F.lit(width)).cast("long"))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_key)
    prev = F.lag(group_key).over(in_bucket)
    first_in_bucket = F.row_number().over(in_bucket) == 1
    starts = F.when(first_in_bucket | ~prev.eqNullSafe(F.col(group_key)), 1).otherwise(0)
    local = (bucketed.withColumn("_start", starts)
             .withColumn("_local", F.sum("_start").over(
                 in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    summary = (local.groupBy("_bucket")
               .agg(F.min_by(group_key, order_key).alias("_first_value"),
                    F.max_by(group_key, order_key).alias("_last_value"),
                    F.max("_local").alias("_runs")))
    ordered = Window.orderBy("_bucket")
    carried = F.coalesce(
        F.col("_first_value").eqNullSafe(F.lag("_last_value").over(ordered))
        & F.lag("_bucket").over(ordered).isNotNull(), F.lit(False))
    summary = summary.withColumn("_cont", F.when(carried, 1).otherwise(0))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_runs") - F.col("_cont")).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(summary.select("_bucket", "_offset", "_cont")),
                       "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_cont"))
                        .cast("long"))
            .drop("_bucket", "_start", "_local", "_offset", "_cont"))
