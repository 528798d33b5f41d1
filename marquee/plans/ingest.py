"""Cleaning raw rating and catalogue text into staged records.

The step-by-step views (scan, strip, split, headers, field projection,
title extraction) show what the cleaner sees; the cleaning jobs write the
accepted records and the quarantined lines in a single pass over the raw
text, partitioned by status, and return the accepted records as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text
from marquee.operators import cleaning
from marquee.session import fresh_work_dir
from marquee.sources import tables

STRIP_CHARS_SQL = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"

# Raw rating lines parsed as the cleaner parses them: p has stripped,
# fields, userId, movieId, rating, ts and the status of each line.
PARSED_RATING_LINES_CTE = f"""
p0 AS (
  SELECT *, string_split(trim(line, {STRIP_CHARS_SQL}), ',') AS fields,
         trim(line, {STRIP_CHARS_SQL}) AS stripped
  FROM rating_lines),
p1 AS (
  SELECT *,
    CASE WHEN regexp_full_match(fields[1], '-?[0-9]+')
         THEN TRY_CAST(fields[1] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(fields[2], '-?[0-9]+')
         THEN TRY_CAST(fields[2] AS BIGINT) END AS movieId,
    CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(fields[4], '-?[0-9]+')
              AND TRY_CAST(fields[4] AS BIGINT) BETWEEN -9000000000000 AND 9000000000000
         THEN to_timestamp(TRY_CAST(fields[4] AS BIGINT)) END AS ts
  FROM p0),
p AS (
  SELECT *,
    CASE WHEN stripped = '' THEN 'blank'
         WHEN fields[1] = 'userId' THEN 'header'
         WHEN len(fields) < 3 THEN 'short'
         WHEN userId IS NULL THEN 'bad_user'
         WHEN movieId IS NULL THEN 'bad_movie'
         WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN 'bad_rating'
         ELSE 'ok' END AS status
  FROM p1)"""

# Raw catalogue lines parsed as the cleaner parses them.
PARSED_MOVIE_LINES_CTE = f"""
q0 AS (
  SELECT *, trim(line, {STRIP_CHARS_SQL}) AS stripped FROM movie_lines),
q1 AS (
  SELECT *,
    regexp_extract(stripped, '^([^,]*),(.*),([^,]*)$', 1) AS id_text,
    regexp_extract(stripped, '^([^,]*),(.*),([^,]*)$', 2) AS title_text,
    regexp_extract(stripped, '^([^,]*),(.*),([^,]*)$', 3) AS genres_text,
    length(stripped) - length(replace(stripped, ',', '')) AS commas
  FROM q0),
q2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_text, '-?[0-9]+')
         THEN TRY_CAST(id_text AS BIGINT) END AS movieId,
    CASE WHEN length(title_text) >= 2 AND starts_with(title_text, '"')
              AND ends_with(title_text, '"')
         THEN replace(substr(title_text, 2, length(title_text) - 2), '""', '"')
         ELSE title_text END AS title
  FROM q1),
q AS (
  SELECT *,
    CASE WHEN stripped = '' THEN 'blank'
         WHEN split_part(stripped, ',', 1) = 'movieId' THEN 'header'
         WHEN commas < 2 THEN 'short'
         WHEN movieId IS NULL THEN 'bad_id'
         WHEN title = '' THEN 'empty_title'
         ELSE 'ok' END AS status
  FROM q2)"""


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating lines exactly as stored, one record per line."""
    return tables.rating_lines(spark, tables_dir).select(
        "line_id", "file", "line_no", F.col("line").alias("value"))


SCAN_TEXT_SQL = "SELECT line_id, file, line_no, line AS value FROM rating_lines"


def drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating and catalogue lines without their header lines, wherever
    in a file a header occurs."""
    ratings = (tables.rating_lines(spark, tables_dir)
               .where(~cleaning.is_header_line(text.RATINGS_HEADER))
               .select(F.lit("ratings").alias("source"), "line_id", "line"))
    movies = (tables.movie_lines(spark, tables_dir)
              .where(~cleaning.is_header_line(text.MOVIES_HEADER))
              .select(F.lit("movies").alias("source"), "line_id", "line"))
    return ratings.unionByName(movies)


DROP_HEADERS_SQL = f"""
SELECT 'ratings' AS source, line_id, line FROM rating_lines
WHERE trim(split_part(line, ',', 1), {STRIP_CHARS_SQL}) <> 'userId'
UNION ALL
SELECT 'movies' AS source, line_id, line FROM movie_lines
WHERE trim(split_part(line, ',', 1), {STRIP_CHARS_SQL}) <> 'movieId'
"""


def strip_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw rating line with whitespace trimmed from both ends."""
    return tables.rating_lines(spark, tables_dir).select(
        "line_id", text.strip_line("line").alias("stripped"))


STRIP_LINE_SQL = f"SELECT line_id, trim(line, {STRIP_CHARS_SQL}) AS stripped FROM rating_lines"


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stripped raw rating line split at every comma, empty fields kept."""
    return tables.rating_lines(spark, tables_dir).select(
        "line_id", text.split_fields(text.strip_line("line")).alias("fields"))


SPLIT_FIELDS_SQL = f"""
SELECT line_id, string_split(trim(line, {STRIP_CHARS_SQL}), ',') AS fields FROM rating_lines
"""


def project_rating_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three fields of each rating line, as unparsed text."""
    parsed = cleaning.parse_rating_lines(tables.rating_lines(spark, tables_dir))
    kept = parsed.where(~F.col("status").isin("blank", "header", "short"))
    return kept.select("line_id", *[text.field_at("fields", i).alias(name) for i, name in
                                    enumerate(["user_text", "movie_text", "rating_text"])])


PROJECT_RATING_FIELDS_SQL = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, fields[1] AS user_text, fields[2] AS movie_text, fields[3] AS rating_text
FROM p WHERE status NOT IN ('blank', 'header', 'short')
"""


def project_movie_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue line cut into id, title and genres text, unchanged."""
    parsed = cleaning.parse_movie_lines(tables.movie_lines(spark, tables_dir))
    kept = parsed.where(~F.col("status").isin("blank", "header", "short"))
    return kept.select("line_id", "id_text", "title_text", "genres_text")


PROJECT_MOVIE_FIELDS_SQL = f"""
WITH {PARSED_MOVIE_LINES_CTE}
SELECT line_id, id_text, title_text, genres_text
FROM q WHERE status NOT IN ('blank', 'header', 'short')
"""


def movie_title_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean title of each catalogue line, with CSV quoting removed."""
    parsed = cleaning.parse_movie_lines(tables.movie_lines(spark, tables_dir))
    kept = parsed.where(~F.col("status").isin("blank", "header", "short"))
    return kept.select("line_id", "title")


MOVIE_TITLE_FIELD_SQL = f"""
WITH {PARSED_MOVIE_LINES_CTE}
SELECT line_id, title FROM q WHERE status NOT IN ('blank', 'header', 'short')
"""


def write_cleaned(parsed: DataFrame, out_dir: str, record_columns: list[str]) -> DataFrame:
    """Write accepted records and quarantined lines in one pass; return what was written.

    Rows land under ``status=ok`` (records) or ``status=<reason>``
    (quarantine, keeping the raw line, its file and line number); blank and
    header lines are skipped. Readers prune to the partition they need.
    """
    rejected = F.col("status") != "ok"
    out = parsed.where(~F.col("status").isin("blank", "header")).select(
        *record_columns,
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file", "line_no", "line")],
        "status")
    out.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return parsed.sparkSession.read.schema(out.schema).parquet(out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(out_dir).where(F.col("status") != "ok")
            .select("line_id", "file", "line_no", F.col("status").alias("reason"), "line"))


RATING_RECORD_COLUMNS = ["line_id", "batch", "userId", "movieId", "rating", "ts"]
MOVIE_RECORD_COLUMNS = ["line_id", "batch", "movieId", "title", "genre"]


def clean_rating_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean raw rating lines into ``out_dir``; return the accepted records."""
    written = write_cleaned(cleaning.parse_rating_lines(lines), out_dir, RATING_RECORD_COLUMNS)
    return written.where(F.col("status") == "ok").select(*RATING_RECORD_COLUMNS)


def clean_movie_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean raw catalogue lines into ``out_dir``; return the accepted records."""
    written = write_cleaned(cleaning.parse_movie_lines(lines), out_dir, MOVIE_RECORD_COLUMNS)
    return written.where(F.col("status") == "ok").select(*MOVIE_RECORD_COLUMNS)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating records of the raw rating lines; rejects are quarantined."""
    out = fresh_work_dir(spark, "clean-ratings")
    return clean_rating_lines(spark, tables.rating_lines(spark, tables_dir), out)


CLEAN_RATINGS_SQL = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, batch, userId, movieId, rating, ts FROM p WHERE status = 'ok'
"""


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie id, title and genres of the raw catalogue lines; rejects quarantined."""
    out = fresh_work_dir(spark, "clean-movies")
    return clean_movie_lines(spark, tables.movie_lines(spark, tables_dir), out)


CLEAN_MOVIES_SQL = f"""
WITH {PARSED_MOVIE_LINES_CTE}
SELECT line_id, batch, movieId, title, genres_text AS genre FROM q WHERE status = 'ok'
"""


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating lines the cleaner rejects, with the first check each fails."""
    parsed = cleaning.parse_rating_lines(tables.rating_lines(spark, tables_dir))
    return cleaning.rejected_lines(parsed, cleaning.RATING_REJECT_REASONS)


REJECTED_RATING_LINES_SQL = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, file, line_no, status AS reason, line
FROM p WHERE status NOT IN ('ok', 'blank', 'header')
"""


def rejected_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue lines the cleaner rejects, with the first check each fails."""
    parsed = cleaning.parse_movie_lines(tables.movie_lines(spark, tables_dir))
    return cleaning.rejected_lines(parsed, cleaning.MOVIE_REJECT_REASONS)


REJECTED_MOVIE_LINES_SQL = f"""
WITH {PARSED_MOVIE_LINES_CTE}
SELECT line_id, file, line_no, status AS reason, line
FROM q WHERE status NOT IN ('ok', 'blank', 'header')
"""


def convert_rating_lines_to_text(spark: SparkSession, lines: DataFrame, out_dir: str
                                 ) -> DataFrame:
    """One-off conversion: headerless three-field text records, unvalidated.

    Records go to ``out_dir``/records as plain text, one per line; lines
    with fewer than three fields go to ``out_dir``/quarantine. Returns the
    records with their line ids.
    """
    parsed = cleaning.parse_rating_lines(lines)
    records = cleaning.three_field_records(parsed)
    records.select("record").write.mode("errorifexists").text(f"{out_dir}/records")
    (cleaning.rejected_lines(parsed, ["short"])
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return records


def convert_ratings_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rating lines as headerless ``user,movie,rating`` text records."""
    out = fresh_work_dir(spark, "ratings-text")
    return convert_rating_lines_to_text(spark, tables.rating_lines(spark, tables_dir), out)


CONVERT_RATINGS_TO_TEXT_SQL = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, fields[1] || ',' || fields[2] || ',' || fields[3] AS record
FROM p WHERE status NOT IN ('blank', 'header', 'short')
"""
