"""Stored history combined with all staged batches, and table maintenance.

Upserting batches one after another equals upserting once, per key, the
row of the last batch holding that key, so the upsert jobs reduce all
batches to that combined source first (a map-side-combined aggregation)
and join the stored table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.operators import refresh as steps
from marquee.operators.batches import batch_catalogue, stored_movies, valid_batch_ratings
from marquee.operators.upserts import (MOVIE_KEY, RATING_KEY, last_per_key, upsert,
                                       upsert_ratings as upsert_rating_rows)
from marquee.plans.sql_common import (BATCH_CATALOGUE_CTE, STORED_MOVIES_CTE,
                                      VALID_BATCH_RATINGS_CTE)
from marquee.schemas import MOVIE_COLUMNS
from marquee.session import fresh_work_dir
from marquee.sources import tables
from marquee.sources.store import MOVIES, RATINGS, TableStore


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_movies(tables.movie_state(spark, tables_dir))


def _all_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: sum and count over every batch's valid ratings."""
    return steps.movie_totals(valid_batch_ratings(tables.staged_ratings(spark, tables_dir)))


def join_totals_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-movie totals beside the totals of all staged batches."""
    stored = _stored(spark, tables_dir).select(
        "movieId", F.col("vote_sum").alias("stored_sum"),
        F.col("vote_count").alias("stored_count"))
    new = _all_batch_totals(spark, tables_dir).select(
        "movieId", F.col("vote_sum").alias("new_sum"), F.col("vote_count").alias("new_count"))
    return stored.join(new, "movieId", "full").select(
        "movieId", "stored_sum", "stored_count", "new_sum", "new_count")


JOIN_TOTALS_OUTER_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {STORED_MOVIES_CTE.strip()},
t AS (SELECT movieId, sum(rating) AS new_sum, count(*) AS new_count FROM r GROUP BY movieId)
SELECT coalesce(s.movieId, t.movieId) AS movieId, s.vote_sum AS stored_sum,
       s.vote_count AS stored_count, t.new_sum, t.new_count
FROM s FULL OUTER JOIN t ON s.movieId = t.movieId
"""


def accumulate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored running totals plus all staged batches, per movie."""
    totals = steps.accumulate(_stored(spark, tables_dir),
                              _all_batch_totals(spark, tables_dir))
    return totals.select("movieId", "vote_sum", "vote_count", "vote_average")


ACCUMULATED_CTE = f"""
{VALID_BATCH_RATINGS_CTE.strip()}, {STORED_MOVIES_CTE.strip()},
t AS (SELECT movieId, sum(rating) AS n_sum, count(*) AS n_count FROM r GROUP BY movieId),
acc AS (
  SELECT coalesce(s.movieId, t.movieId) AS movieId,
         coalesce(s.vote_sum, 0) + coalesce(t.n_sum, 0) AS vote_sum,
         CAST(coalesce(s.vote_count, 0) + coalesce(t.n_count, 0) AS BIGINT) AS vote_count
  FROM s FULL OUTER JOIN t ON s.movieId = t.movieId),
a AS (SELECT *, CASE WHEN vote_count > 0 THEN vote_sum / vote_count END AS vote_average
      FROM acc)"""

ACCUMULATE_TOTALS_SQL = f"""
WITH {ACCUMULATED_CTE}
SELECT movieId, vote_sum, vote_count, vote_average FROM a
"""


def score_incremental(spark: SparkSession, tables_dir: str,
                      m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Every movie scored on stored totals plus all staged batches."""
    totals = steps.accumulate(_stored(spark, tables_dir),
                              _all_batch_totals(spark, tables_dir))
    return steps.score_totals(totals, m).select(
        "movieId", "vote_sum", "vote_count", "vote_average", "weighted_rating")


SCORE_INCREMENTAL_SQL = f"""
WITH {ACCUMULATED_CTE}, c AS (SELECT avg(vote_average) AS c FROM a)
SELECT movieId, vote_sum, vote_count, vote_average,
       CASE WHEN vote_average IS NOT NULL
            THEN (vote_sum + 1000 * c.c) / (vote_count + 1000) END AS weighted_rating
FROM a, c
"""


def join_merge_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify rating keys as matched, source-only or target-only.

    Both sides are first reduced to one row per key (the target's row
    count, the source's batch count), so the join never meets a hot key.
    """
    target = (tables.rating_state(spark, tables_dir).groupBy(*RATING_KEY)
              .agg(F.count(F.lit(1)).alias("target_rows")))
    source = (valid_batch_ratings(tables.staged_ratings(spark, tables_dir))
              .groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("source_batches")))
    joined = target.join(source, RATING_KEY, "full")
    status = (F.when(F.col("target_rows").isNotNull() & F.col("source_batches").isNotNull(),
                     "matched")
              .when(F.col("source_batches").isNotNull(), "source_only")
              .otherwise("target_only"))
    return joined.select(*RATING_KEY, status.alias("status"),
                         F.coalesce(F.col("target_rows"), F.lit(0)).alias("target_rows"),
                         F.coalesce(F.col("source_batches"), F.lit(0)).alias("source_batches"))


JOIN_MERGE_MATCH_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
t AS (SELECT userId, movieId, count(*) AS n FROM rating_state GROUP BY userId, movieId),
src AS (SELECT userId, movieId, count(*) AS n FROM r GROUP BY userId, movieId)
SELECT coalesce(t.userId, src.userId) AS userId, coalesce(t.movieId, src.movieId) AS movieId,
       CASE WHEN t.n IS NOT NULL AND src.n IS NOT NULL THEN 'matched'
            WHEN src.n IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS status,
       CAST(coalesce(t.n, 0) AS BIGINT) AS target_rows,
       CAST(coalesce(src.n, 0) AS BIGINT) AS source_batches
FROM t FULL OUTER JOIN src ON t.userId = src.userId AND t.movieId = src.movieId
"""


def upsert_all_ratings(target: DataFrame, staged: DataFrame) -> DataFrame:
    """The ratings table after upserting every staged batch in order."""
    combined = last_per_key(valid_batch_ratings(staged), RATING_KEY, "batch", ["rating"])
    return upsert_rating_rows(target, combined, check_unique=False)     # reduced just above


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all staged batches into the stored ratings table and write it."""
    store = TableStore(spark, fresh_work_dir(spark, "upsert-ratings"))
    target = tables.rating_state(spark, tables_dir)
    store.commit(ratings=upsert_all_ratings(target, tables.staged_ratings(spark, tables_dir)),
                 note="upsert")
    return store.read(RATINGS)


UPSERT_RATINGS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
src AS (SELECT userId, movieId, arg_max(rating, batch) AS rating FROM r
        GROUP BY userId, movieId)
SELECT t.userId, t.movieId, coalesce(src.rating, t.rating) AS rating
FROM rating_state t LEFT JOIN src ON t.userId = src.userId AND t.movieId = src.movieId
UNION ALL
SELECT userId, movieId, rating FROM src
WHERE NOT EXISTS (SELECT 1 FROM rating_state t
                  WHERE t.userId = src.userId AND t.movieId = src.movieId)
"""


def upsert_all_movies(target: DataFrame, catalogue_rows: DataFrame) -> DataFrame:
    """The movie table after upserting every batch's catalogue in order.

    Each catalogue row is a whole movie row with null statistics.
    """
    latest = last_per_key(batch_catalogue(catalogue_rows), MOVIE_KEY, "batch",
                          ["title", "genre"])
    source = latest.select("movieId", "title", "genre", *[
        F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in MOVIE_COLUMNS[3:]])
    return upsert(target.select(*MOVIE_COLUMNS), source.select(*MOVIE_COLUMNS), MOVIE_KEY)


def upsert_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every batch's catalogue into the stored movie table and write it."""
    store = TableStore(spark, fresh_work_dir(spark, "upsert-movies"))
    target = tables.movie_state(spark, tables_dir)
    store.commit(movies=upsert_all_movies(target, tables.catalogue_rows(spark, tables_dir)),
                 note="upsert")
    return store.read(MOVIES)


UPSERT_MOVIES_SQL = f"""
WITH {BATCH_CATALOGUE_CTE},
src AS (SELECT movieId, title, genre
        FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY batch DESC) AS pick
              FROM k)
        WHERE pick = 1)
SELECT t.movieId,
       CASE WHEN src.movieId IS NOT NULL THEN src.title ELSE t.title END AS title,
       CASE WHEN src.movieId IS NOT NULL THEN src.genre ELSE t.genre END AS genre,
       CASE WHEN src.movieId IS NULL THEN t.vote_average END AS vote_average,
       CASE WHEN src.movieId IS NULL THEN t.vote_count END AS vote_count,
       CASE WHEN src.movieId IS NULL THEN t.vote_sum END AS vote_sum,
       CASE WHEN src.movieId IS NULL THEN t.weighted_rating END AS weighted_rating
FROM movie_state t LEFT JOIN src ON t.movieId = src.movieId
UNION ALL
SELECT movieId, title, genre, NULL, NULL, NULL, NULL FROM src
WHERE movieId NOT IN (SELECT movieId FROM movie_state WHERE movieId IS NOT NULL)
"""


def create_tables_if_absent(spark: SparkSession, tables_dir: str,
                            mode: str = "additive") -> DataFrame:
    """Create any missing table empty with the mode's schema, before a load.

    Here the movie and ratings locations already hold the folder's stored
    tables, so nothing is created and the movie table is returned as it is.
    """
    store = TableStore(spark, fresh_work_dir(spark, "create-tables"))
    store.commit(tables.table_path(tables_dir, tables.MOVIE_STATE),
                 tables.table_path(tables_dir, tables.RATING_STATE), batch=0, note="adopt")
    store.create_if_absent(mode)
    return store.read(MOVIES).select(*MOVIE_COLUMNS)


CREATE_TABLES_IF_ABSENT_SQL = """
SELECT movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
FROM movie_state
"""


def restore_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the movie table with an exact copy of the saved one.

    The store first holds a different movie table (an empty one), then is
    restored from the saved copy and read back.
    """
    store = TableStore(spark, fresh_work_dir(spark, "restore"))
    store.create_if_absent("additive")
    store.restore(movies=tables.movie_state(spark, tables_dir))
    return store.read(MOVIES).select(*MOVIE_COLUMNS)


RESTORE_TABLE_SQL = CREATE_TABLES_IF_ABSENT_SQL
