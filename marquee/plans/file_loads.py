"""Jobs that write staged or plain files and load them again by their path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.plans.ingest import convert_ratings_to_text, project_movie_fields
from marquee.plans.refresh import load_raw_files, start_store
from marquee.session import fresh_work_dir
from marquee.sources import tables
from marquee.sources.files import read_movies_csv, read_ratings_csv, write_text_records


def scan_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged headerless rating records as typed rows; what doesn't parse is null."""
    path = fresh_work_dir(spark, "ratings-csv")
    write_text_records(convert_ratings_to_text(spark, tables_dir), path)
    return read_ratings_csv(spark, path)


def scan_movies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged headerless catalogue records as typed rows, quoted titles unquoted."""
    path = fresh_work_dir(spark, "movies-csv")
    fields = project_movie_fields(spark, tables_dir)
    write_text_records(fields.select(
        F.concat_ws(",", "id_text", "title_text", "genres_text").alias("record")), path)
    return read_movies_csv(spark, path)


def load_plain_files(spark: SparkSession, tables_dir: str,
                     m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Raw rating and catalogue lines, given as plain files, loaded as one new batch."""
    store = start_store(spark, tables_dir, "plain-files")
    paths = []
    for name, lines in (("ratings", tables.rating_lines(spark, tables_dir)),
                        ("movies", tables.movie_lines(spark, tables_dir))):
        paths.append(f"{store.root}/plain/{name}")
        lines.orderBy("line_id").select("line").write.text(paths[-1])
    return load_raw_files(spark, *paths, store.root, m=m)
