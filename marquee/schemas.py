"""Fixed table schemas. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored ratings table: one vote per row, keyed by (userId, movieId).
RATINGS = T.StructType([
    T.StructField("userId", T.LongType(), False),
    T.StructField("movieId", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), False),
])

# Catalogue rows as the cleaner emits them.
CATALOGUE = T.StructType([
    T.StructField("movieId", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("genre", T.StringType(), True),
])

# Movie table of the additive and recompute modes: catalogue plus running
# vote totals and the score.
MOVIES = T.StructType(CATALOGUE.fields + [
    T.StructField("vote_average", T.DoubleType(), True),
    T.StructField("vote_count", T.LongType(), True),
    T.StructField("vote_sum", T.DoubleType(), True),
    T.StructField("weighted_rating", T.DoubleType(), True),
])

# Movie table of the per-batch mode, which keeps no running sum.
MOVIES_BATCH_MODE = T.StructType(
    [f for f in MOVIES.fields if f.name != "vote_sum"])

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
MOVIE_COLUMNS_BATCH_MODE = [f.name for f in MOVIES_BATCH_MODE.fields]

# Typed rating records produced by cleaning raw rating lines.
STAGED_RATINGS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("ts", T.TimestampType(), True),
])

# Typed catalogue records produced by cleaning raw catalogue lines.
CATALOGUE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("genre", T.StringType(), True),
])


def movie_schema(mode: str) -> T.StructType:
    """Movie-table schema of a refresh mode."""
    return MOVIES_BATCH_MODE if mode == "batch" else MOVIES
