"""Column expressions for raw text lines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw line: space, tab, carriage
# return, line feed, form feed and vertical tab. No-break spaces and
# byte-order marks are not whitespace here.
LINE_WHITESPACE = " \t\r\n\f\v"

# Header field names of the raw rating and catalogue files.
RATINGS_HEADER = "userId"
MOVIES_HEADER = "movieId"

# A base-10 integer: optional minus sign, then digits only.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# A finite decimal: optional sign, digits, at most one point.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# First field, everything up to the last comma, and the last field.
CATALOGUE_LINE_PATTERN = r"(?s)\A([^,]*),(.*),([^,]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Trim line whitespace from both ends, leaving the inside alone."""
    return F.btrim(_col(line), F.lit(LINE_WHITESPACE))


def split_fields(line: Column | str) -> Column:
    """Split at every comma, ignoring quotes and keeping empty fields."""
    return F.split(_col(line), ",", -1)


def field_at(fields: Column | str, index: int) -> Column:
    """Field by 0-based position; null when the array is shorter."""
    return F.get(_col(fields), F.lit(index))


def first_field(line: Column | str) -> Column:
    """Text before the first comma (the whole line if it has none)."""
    return F.substring_index(_col(line), ",", 1)


def comma_count(line: Column | str) -> Column:
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))


def parse_long(text: Column | str) -> Column:
    """A base-10 integer within 64 bits as BIGINT, else null."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_finite_decimal(text: Column | str) -> Column:
    """A plain finite decimal as DOUBLE, else null; NaN and words fail."""
    c = _col(text)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) < F.lit(float("inf"))), value)


def epoch_seconds_to_ts(text: Column | str) -> Column:
    """Epoch seconds as a UTC instant when the text is a base-10 integer."""
    seconds = parse_long(text)
    # Seconds whose microseconds would overflow a 64-bit value give null.
    in_range = seconds.between(-9_223_372_036_854, 9_223_372_036_854)
    return F.when(in_range, F.timestamp_seconds(seconds))


def catalogue_id_text(line: Column | str) -> Column:
    """Text before the first comma of a catalogue line with two commas."""
    return F.regexp_extract(_col(line), CATALOGUE_LINE_PATTERN, 1)


def catalogue_title_text(line: Column | str) -> Column:
    """Everything between the first and the last comma."""
    return F.regexp_extract(_col(line), CATALOGUE_LINE_PATTERN, 2)


def catalogue_genres_text(line: Column | str) -> Column:
    """Text after the last comma."""
    return F.regexp_extract(_col(line), CATALOGUE_LINE_PATTERN, 3)


def unquote_title(title_text: Column | str) -> Column:
    """Remove CSV quoting: enclosing quotes go, doubled inner quotes halve."""
    c = _col(title_text)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def join_record(*fields: Column | str) -> Column:
    """Join fields with commas, adding no quotes."""
    return F.concat_ws(",", *[_col(f) for f in fields])
