"""File sources and sinks: raw text lines and headerless CSV.

Raw rating and catalogue files are read as text, one row per line, with
the file they came from and the load batch taken from a ``batch=NN``
folder in the path. Staged files are headerless CSV read with a fixed
schema, never inferred; the catalogue reader honours quoted titles with
commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import parse_finite_decimal, parse_long
from marquee.session import checkpoint_root

# Folder naming that carries a file's load batch, as in ratings/batch=01/.
BATCH_IN_PATH = r"batch=(\d+)"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files: line_id, batch, file, line_no, line.

    ``line_no`` counts from 1 within each file and ``line_id`` from 0 over
    all files in path order, both following file order even when a large
    file is read as several splits. Each split numbers its lines in
    parallel; the splits and files are then shifted by prefix sums over
    tables with one row per split and per file. The scan is checkpointed
    first so the numbering is stable if a task is re-run. ``batch`` comes
    from a ``batch=NN`` folder in the path (null without one). Nothing is
    trimmed or dropped.
    """
    checkpoint_root(spark)
    raw = (spark.read.text(path)
           .select(F.input_file_name().alias("file"),
                   F.input_file_block_start().alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line"))
           .checkpoint(eager=True))
    splits = (raw.groupBy("file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    earlier_splits = (Window.partitionBy("file").orderBy("_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn(
        "_split_start", F.coalesce(F.sum("_n").over(earlier_splits), F.lit(0)))
    files = splits.groupBy("file").agg(F.sum("_n").alias("_lines"))
    earlier_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn(
        "_file_start", F.coalesce(F.sum("_lines").over(earlier_files), F.lit(0)))
    line_no = F.col("_split_start") + F.col("_pos") - F.col("_first") + 1
    return (raw.join(splits.select("file", "_block", "_first", "_split_start"),
                     ["file", "_block"])
            .join(files.select("file", "_file_start"), "file")
            .select((F.col("_file_start") + line_no - 1).alias("line_id"),
                    F.regexp_extract("file", BATCH_IN_PATH, 1).try_cast("int").alias("batch"),
                    "file", line_no.cast("int").alias("line_no"), "line"))


def write_text_records(records: DataFrame, path: str, column: str = "record") -> None:
    """Write one string column as headerless text files, one record per line."""
    records.select(column).write.mode("errorifexists").text(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless rating CSV (userId, movieId, rating) with the fixed schema.

    A field that is no number is read as null and leaves the others as they
    are, so callers can reject it; NaN stays NaN.
    """
    rows = spark.read.schema("userId STRING, movieId STRING, rating STRING").csv(path)
    rating = F.when(F.col("rating") == "NaN", F.lit(float("nan"))).otherwise(
        parse_finite_decimal("rating"))
    return rows.select(parse_long("userId").alias("userId"), parse_long("movieId").alias("movieId"),
                       rating.alias("rating"))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless catalogue CSV (movieId, title, genre) with the fixed schema.

    Titles may be quoted to hold commas; a doubled quote inside is a quote.
    """
    rows = (spark.read.schema("movieId STRING, title STRING, genre STRING")
            .option("quote", '"').option("escape", '"').csv(path))
    return rows.withColumn("movieId", parse_long("movieId"))


def write_movies_csv(movies: DataFrame, path: str) -> None:
    """Headerless catalogue CSV, quoting titles only where needed."""
    (movies.select("movieId", "title", "genre").write.mode("errorifexists")
     .option("quote", '"').option("escape", '"').csv(path))


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Headerless rating CSV (userId, movieId, rating)."""
    ratings.select("userId", "movieId", "rating").write.mode("errorifexists").csv(path)
