"""Parsing raw rating and catalogue lines into typed records.

Cleaning is one narrow stage: every line is judged on its own, so there is
no shuffle, and every expression is a built-in that stays inside generated
code. Each line gets a ``status``: ``blank`` and ``header`` lines are
skipped, ``ok`` lines become records, and every other status names the
first check the line fails; those lines go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text

# Statuses of a raw rating line, in the order the checks run.
RATING_REJECT_REASONS = ["short", "bad_user", "bad_movie", "bad_rating"]
# Statuses of a raw catalogue line, in the order the checks run.
MOVIE_REJECT_REASONS = ["short", "bad_id", "empty_title"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Raw rating lines with their fields, typed values and a status.

    Adds stripped, fields, status, userId, movieId, rating and ts. A line
    whose first field is exactly ``userId`` is a header; a byte-order mark
    in front of it makes it an ordinary (rejected) line.
    """
    stripped = text.strip_line("line")
    parsed = lines.withColumn("stripped", stripped).withColumn(
        "fields", text.split_fields("stripped"))
    f0, f1, f2, f3 = (text.field_at("fields", i) for i in range(4))
    parsed = parsed.withColumns({
        "userId": text.parse_long(f0),
        "movieId": text.parse_long(f1),
        "rating": text.parse_finite_decimal(f2),
        "ts": text.epoch_seconds_to_ts(f3),
    })
    status = (F.when(F.col("stripped") == "", "blank")
              .when(f0 == text.RATINGS_HEADER, "header")
              .when(F.size("fields") < 3, "short")
              .when(F.col("userId").isNull(), "bad_user")
              .when(F.col("movieId").isNull(), "bad_movie")
              .when(F.col("rating").isNull(), "bad_rating")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Raw catalogue lines cut into id, title and genres, with a status.

    The id is the text before the first comma, the genres the text after
    the last, and the title everything between, so commas inside titles
    survive. CSV quoting around the title is removed.
    """
    parsed = lines.withColumn("stripped", text.strip_line("line"))
    s = F.col("stripped")
    parsed = parsed.withColumns({
        "id_text": text.catalogue_id_text(s),
        "title_text": text.catalogue_title_text(s),
        "genres_text": text.catalogue_genres_text(s),
    })
    parsed = parsed.withColumns({
        "movieId": text.parse_long("id_text"),
        "title": text.unquote_title("title_text"),
        "genre": F.col("genres_text"),
    })
    status = (F.when(s == "", "blank")
              .when(text.first_field(s) == text.MOVIES_HEADER, "header")
              .when(text.comma_count(s) < 2, "short")
              .when(F.col("movieId").isNull(), "bad_id")
              .when(F.col("title") == "", "empty_title")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Typed rating records of the accepted lines."""
    return (parsed.where(F.col("status") == "ok")
            .select("line_id", "batch", "userId", "movieId", "rating", "ts"))


def accepted_movies(parsed: DataFrame) -> DataFrame:
    """Typed catalogue records of the accepted lines."""
    return (parsed.where(F.col("status") == "ok")
            .select("line_id", "batch", "movieId", "title", "genre"))


def rejected_lines(parsed: DataFrame, reasons: list[str]) -> DataFrame:
    """Lines that fail a check, with the first failing check as the reason."""
    return (parsed.where(F.col("status").isin(reasons))
            .select("line_id", "file", "line_no", F.col("status").alias("reason"), "line"))


def is_header_line(header: str):
    """Whether the trimmed text before the first comma equals ``header``."""
    return text.strip_line(text.first_field(F.col("line"))) == header


def three_field_records(parsed_ratings: DataFrame) -> DataFrame:
    """First three fields of each non-blank, non-header line of three or more
    fields, joined by commas and otherwise unchanged."""
    fields = [text.field_at("fields", i) for i in range(3)]
    return (parsed_ratings.where(~F.col("status").isin("blank", "header", "short"))
            .select("line_id", text.join_record(*fields).alias("record")))
