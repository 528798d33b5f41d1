"""Structured Streaming jobs over staged files as they land.

Every job reads a landing folder with the file source, runs until the
files present are processed (``availableNow``) and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off:

* ``stream_clean_ratings``: raw rating lines cleaned as they arrive; the
  built-in file sink commits each micro-batch exactly once;
* ``stream_vote_totals``: running per-movie totals kept in Spark's state
  store, the full result written per micro-batch and committed by epoch;
* ``stream_ratings_over_time``: monthly counts and means that drop rows
  older than the event-time watermark (latest time seen minus a delay);
* ``stream_dedup_ratings``: re-delivered rows dropped, the first copy kept;
* ``stream_refresh``: the additive refresh driven by arriving batches.

Jobs whose results are rewritten per micro-batch commit them through an
epoch log: a micro-batch re-run after a failure finds its epoch committed
and is skipped, so nothing is counted twice or lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.operators import cleaning
from marquee.operators.batches import valid_rating_rows
from marquee.plans import refresh
from marquee.plans.batch_stats import utc_month
from marquee.plans.ingest import RATING_RECORD_COLUMNS
from marquee.sources.store import EpochLog, TableStore

RATING_LINES_SCHEMA = "line_id BIGINT, batch INT, file STRING, line_no INT, line STRING"
DEDUP_KEY = ["batch", "userId", "movieId", "rating", "ts"]


def staged_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Staged rating files landing in ``landing``, read as a stream."""
    reader = spark.readStream.schema(schemas.STAGED_RATINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_clean_ratings(spark: SparkSession, landing: str, work_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Clean raw rating lines as files land; return the accepted records.

    Accepted records and quarantined lines go to one Parquet output
    partitioned by status. The file sink's commit log makes every line
    land exactly once, also across restarts.
    """
    reader = spark.readStream.schema(RATING_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    parsed = cleaning.parse_rating_lines(reader.parquet(landing))
    rejected = F.col("status") != "ok"
    out = parsed.where(~F.col("status").isin("blank", "header")).select(
        *RATING_RECORD_COLUMNS,
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file", "line_no", "line")],
        "status")
    _run(out.writeStream.format("parquet").partitionBy("status")
         .option("path", f"{work_dir}/cleaned"), f"{work_dir}/checkpoint")
    return (spark.read.parquet(f"{work_dir}/cleaned").where(F.col("status") == "ok")
            .select(*RATING_RECORD_COLUMNS))


def stream_vote_totals(spark: SparkSession, landing: str, work_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Running per-movie vote totals over valid staged rows as they land."""
    totals = (valid_rating_rows(staged_stream(spark, landing, files_per_trigger))
              .groupBy("movieId")
              .agg(F.sum("rating").alias("vote_sum"), F.count("rating").alias("vote_count")))
    log = EpochLog(spark, f"{work_dir}/totals")

    def publish(batch: DataFrame, epoch: int) -> None:
        log.commit(batch, epoch)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish),
         f"{work_dir}/checkpoint")
    return (log.read(totals_schema())
            .withColumn("vote_average", F.col("vote_sum") / F.col("vote_count"))
            .select("movieId", "vote_sum", "vote_count", "vote_average"))


def totals_schema() -> str:
    return "movieId BIGINT, vote_sum DOUBLE, vote_count BIGINT"


LATEST_SCHEMA = "batch INT, latest TIMESTAMP"
MONTHLY_SCHEMA = "movieId BIGINT, month_start TIMESTAMP, n_ratings BIGINT, rating_sum DOUBLE"


def stream_ratings_over_time(spark: SparkSession, landing: str, work_dir: str,
                             delay_days: int = 30, files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Monthly rating counts and means per movie, dropping rows that arrive too late.

    The watermark of a load batch is the latest rating time of all batches
    with a smaller number minus ``delay_days``; its rows below that are
    dropped. So the result doesn't depend on how many files a batch has or
    how they fall into micro-batches, as long as batches arrive in order.
    The latest times (a row per batch and epoch) are committed before the
    monthly table; repeating either after a failure changes nothing.
    """
    rows = valid_rating_rows(staged_stream(spark, landing, files_per_trigger)).where(
        F.col("ts").isNotNull())
    log = EpochLog(spark, f"{work_dir}/monthly")
    times = EpochLog(spark, f"{work_dir}/latest-times", append=True)
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)

    def merge(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        times.commit(batch.groupBy("batch").agg(F.max("ts").alias("latest")), epoch)
        cutoffs = (times.read(LATEST_SCHEMA).groupBy("batch").agg(F.max("latest").alias("latest"))
                   .select("batch", (F.max("latest").over(earlier)
                                     - F.expr(f"INTERVAL {int(delay_days)} DAYS")).alias("cutoff")))
        kept = (batch.join(F.broadcast(cutoffs), "batch")       # one row per batch
                .where(F.col("cutoff").isNull() | (F.col("ts") >= F.col("cutoff"))))
        month_start = F.timestamp_seconds(F.unix_date(utc_month()).cast("long") * 86400)
        partial = (kept.groupBy("movieId", month_start.alias("month_start"))
                   .agg(F.count(F.lit(1)).alias("n_ratings"),
                        F.sum("rating").alias("rating_sum")))
        merged = (log.read(MONTHLY_SCHEMA).unionByName(partial)
                  .groupBy("movieId", "month_start")
                  .agg(F.sum("n_ratings").alias("n_ratings"),
                       F.sum("rating_sum").alias("rating_sum")))
        log.commit(merged, epoch)

    _run(rows.writeStream.foreachBatch(merge), f"{work_dir}/checkpoint")
    return log.read(MONTHLY_SCHEMA).select(
        "movieId", "month_start", "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


def stream_dedup_ratings(spark: SparkSession, landing: str, work_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Drop re-delivered staged rows as they land, keeping each first copy.

    Within a micro-batch each distinct row keeps its smallest seq (nulls
    and NaN compare equal in grouping); rows already delivered by an
    earlier micro-batch are removed with an anti-join against the rows
    kept so far. A row can only repeat one of its own batch, so the lookup
    filters the kept rows to the batches the micro-batch holds; the filter
    reaches the Parquet reader, which skips row groups of other batches.
    Each epoch appends its new rows exactly once.
    """
    stream = staged_stream(spark, landing, files_per_trigger)
    log = EpochLog(spark, f"{work_dir}/kept", append=True)
    columns = ["seq", *DEDUP_KEY]

    def keep_first(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        present = [r[0] for r in batch.select("batch").distinct().collect()]
        first = batch.groupBy(*DEDUP_KEY).agg(F.min("seq").alias("seq")).select(*columns)
        seen = (log.read(schemas.STAGED_RATINGS).where(F.col("batch").isin(present))
                .select(*DEDUP_KEY))
        match = [first[c].eqNullSafe(seen[c]) for c in DEDUP_KEY]
        log.commit(first.join(seen, match, "left_anti"), epoch)

    _run(stream.writeStream.foreachBatch(keep_first), f"{work_dir}/checkpoint")
    return log.read(schemas.STAGED_RATINGS).select(*columns)


class LateRows(ValueError):
    """Ratings arrived for a batch that the tables already include."""


def stream_refresh(spark: SparkSession, landing: str, catalogue_rows: DataFrame,
                   store: TableStore, work_dir: str, m: float = DEFAULT_PRIOR_WEIGHT
                   ) -> DataFrame:
    """Drive the additive refresh from staged batches as they land.

    Each micro-batch applies the batches it holds, in order, through the
    store. A micro-batch re-run after a stop skips the batches it has
    committed before, so votes are never counted twice. All files of a batch
    must have landed before the job runs: rows that come later for a batch
    already applied raise ``LateRows`` rather than get lost.
    """
    stream = staged_stream(spark, landing)

    def apply(batch: DataFrame, epoch: int) -> None:
        present = sorted(int(r[0]) for r in batch.select("batch").distinct().collect())
        own = f"{work_dir} epoch {epoch}"
        late = [b for b in present if b <= store.last_batch() and store.note_of(b) != own]
        if late:
            raise LateRows(f"rows for batches {late}, which are already applied")
        if present:
            refresh.load_batches(store, batch, catalogue_rows, "additive", m,
                                 batches=present, note=own,
                                 quarantine_dir=(f"{work_dir}/quarantine/"
                                                 f"{epoch:09d}-{uuid.uuid4().hex[:8]}"))

    _run(stream.writeStream.foreachBatch(apply), f"{work_dir}/checkpoint")
    return store.read("movies")
