"""Readers for the input tables of a load, stored as Parquet in one folder.

Each reader returns a lazy scan, so Catalyst prunes columns and pushes
filters into the Parquet reader of whatever plan uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of a load, by name.
RATING_LINES = "rating_lines"        # raw rating files, one row per line
STAGED_RATINGS = "staged_ratings"    # typed rating rows, in load batches
RATING_STATE = "rating_state"        # stored ratings table before the load
MOVIE_LINES = "movie_lines"          # raw catalogue files, one row per line
CATALOGUE_ROWS = "catalogue_rows"    # typed catalogue rows, per load batch
MOVIE_STATE = "movie_state"          # stored movie table before the load


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of the folder, as a lazy scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATING_LINES)


def staged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGED_RATINGS)


def rating_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATING_STATE)


def movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVIE_LINES)


def catalogue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOGUE_ROWS)


def movie_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVIE_STATE)
