"""Data-quality reports run before a load.

They expose what a load would drop, supersede or fail to update: invalid
and repeated rating rows, movies rated but not catalogued, movies stored
but absent from a batch's catalogue, and how catalogues change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.batches import (batch_catalogue, in_parts, stored_movies,
                                       valid_batch_ratings, valid_rating_rows)
from marquee.operators.quality import classify_staged_rows, reason_counts
from marquee.plans.sql_common import (BATCH_CATALOGUE_CTE, STORED_MOVIES_CTE,
                                      VALID_BATCH_RATINGS_CTE)
from marquee.session import fresh_work_dir
from marquee.sources import tables


def validate_staged_ratings(spark: SparkSession, tables_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Per staged batch, rows kept and rows rejected or superseded, by reason.

    The rows not kept are written to ``quarantine_dir``, each with its reason.
    """
    staged = tables.staged_ratings(spark, tables_dir)
    folder = quarantine_dir or fresh_work_dir(spark, "validation")
    not_kept = classify_staged_rows(staged).where(F.col("reason") != "kept")
    not_kept.write.mode("errorifexists").parquet(folder)
    return reason_counts(staged, spark.read.schema(not_kept.schema).parquet(folder))


VALIDATE_STAGED_RATINGS_SQL = """
WITH v AS (
  SELECT batch, userId, movieId, max(seq) AS last_seq FROM staged_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating)
  GROUP BY batch, userId, movieId),
classified AS (
  SELECT s.batch,
         CASE WHEN s.userId IS NULL THEN 'null_user'
              WHEN s.movieId IS NULL THEN 'null_movie'
              WHEN s.rating IS NULL THEN 'null_rating'
              WHEN isnan(s.rating) THEN 'nan_rating'
              WHEN s.seq < v.last_seq THEN 'superseded'
              ELSE 'kept' END AS reason
  FROM staged_ratings s
  LEFT JOIN v ON s.batch = v.batch AND s.userId = v.userId AND s.movieId = v.movieId),
reasons AS (SELECT * FROM (VALUES ('null_user'), ('null_movie'), ('null_rating'),
                                  ('nan_rating'), ('superseded'), ('kept')) AS t(reason)),
batches AS (SELECT DISTINCT batch FROM staged_ratings)
SELECT b.batch, x.reason, count(c.reason) AS rows
FROM batches b CROSS JOIN reasons x
LEFT JOIN classified c ON c.batch = b.batch AND c.reason = x.reason
GROUP BY b.batch, x.reason
"""


def duplicate_rating_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys a staged batch holds more than once, and which rating the load keeps."""
    staged = in_parts(tables.staged_ratings(spark, tables_dir), "batch", "userId", "movieId")
    return (valid_rating_rows(staged).groupBy("batch", "userId", "movieId")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_ratings"),
                 F.max_by("rating", "seq").alias("kept_rating"))
            .where(F.col("n_rows") >= 2))


DUPLICATE_RATING_KEYS_SQL = """
SELECT batch, userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_ratings,
       arg_max(rating, seq) AS kept_rating
FROM staged_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY batch, userId, movieId
HAVING count(*) >= 2
"""


def latest_batch_catalogue(catalogue: DataFrame) -> DataFrame:
    """The catalogue of the greatest batch number, one row per movie."""
    k = batch_catalogue(catalogue)
    latest = catalogue.agg(F.max("batch")).scalar()
    return k.where(F.col("batch") == latest)


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies of the latest catalogue that nobody has rated anywhere.

    The rated ids are reduced to distinct movies (with partial aggregation)
    before the anti-join, so the ratings never shuffle whole.
    """
    latest = latest_batch_catalogue(tables.catalogue_rows(spark, tables_dir))
    staged_ids = valid_batch_ratings(tables.staged_ratings(spark, tables_dir)).select("movieId")
    stored_ids = tables.rating_state(spark, tables_dir).select("movieId")
    rated = staged_ids.unionByName(stored_ids).distinct()
    return latest.join(rated, "movieId", "left_anti").select("movieId", "title", "genre")


UNRATED_MOVIES_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()}
SELECT movieId, title, genre FROM k
WHERE batch = (SELECT max(batch) FROM catalogue_rows)
  AND movieId NOT IN (SELECT movieId FROM r)
  AND movieId NOT IN (SELECT movieId FROM rating_state)
"""


def stale_catalogue_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, movies the table already holds that the batch's catalogue omits.

    A movie is held before batch b when it is stored or catalogued in an
    earlier batch. Each held movie is expanded to the batches after it first
    appears (movies times batches rows, independent of the ratings), then
    the batch's catalogue is anti-joined and its lost votes counted.
    """
    catalogue_rows = tables.catalogue_rows(spark, tables_dir)
    k = batch_catalogue(catalogue_rows).select("batch", "movieId")
    stored = stored_movies(tables.movie_state(spark, tables_dir)).select(
        "movieId", F.lit(0).alias("batch"))
    first_seen = (stored.unionByName(k).groupBy("movieId")
                  .agg(F.min("batch").alias("_first")))
    last_batch = catalogue_rows.agg(F.max("batch")).scalar()
    later = F.when(F.col("_first") < last_batch,
                   F.sequence(F.greatest(F.col("_first") + 1, F.lit(1)), last_batch))
    held = first_seen.select("movieId", F.explode(later).alias("batch"))
    stale = held.join(k, ["batch", "movieId"], "left_anti")
    votes = (valid_batch_ratings(tables.staged_ratings(spark, tables_dir))
             .groupBy("batch", "movieId").agg(F.count(F.lit(1)).alias("_n")))
    return (stale.join(votes, ["batch", "movieId"], "left")
            .select("batch", "movieId",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lost_votes")))


STALE_CATALOGUE_MOVIES_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()}, {STORED_MOVIES_CTE.strip()},
first_seen AS (
  SELECT movieId, min(b) AS first_b
  FROM (SELECT movieId, 0 AS b FROM s UNION ALL SELECT movieId, batch FROM k)
  GROUP BY movieId),
batches AS (SELECT DISTINCT batch FROM catalogue_rows),
held AS (SELECT b.batch, f.movieId FROM first_seen f JOIN batches b ON f.first_b < b.batch),
votes AS (SELECT batch, movieId, count(*) AS n FROM r GROUP BY batch, movieId)
SELECT h.batch, h.movieId, CAST(coalesce(v.n, 0) AS BIGINT) AS lost_votes
FROM held h
LEFT JOIN votes v ON v.batch = h.batch AND v.movieId = h.movieId
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.batch = h.batch AND k.movieId = h.movieId)
"""


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Between consecutive catalogues: movies added, removed or retitled.

    Each batch's catalogue is joined with the previous one on (batch,
    movieId) by shifting the earlier batch number up by one.
    """
    catalogue_rows = tables.catalogue_rows(spark, tables_dir)
    k = batch_catalogue(catalogue_rows)
    now = k.select("batch", "movieId", F.col("title").alias("new_title"),
                   F.col("genre").alias("_new_genre"), F.lit(True).alias("_in_new"))
    before = k.select((F.col("batch") + 1).alias("batch"), "movieId",
                      F.col("title").alias("old_title"),
                      F.col("genre").alias("_old_genre"), F.lit(True).alias("_in_old"))
    first_batch = catalogue_rows.agg(F.min("batch")).scalar()
    last_batch = catalogue_rows.agg(F.max("batch")).scalar()
    both = now.join(before, ["batch", "movieId"], "full").where(
        (F.col("batch") > first_batch) & (F.col("batch") <= last_batch))
    differs = (~F.col("old_title").eqNullSafe(F.col("new_title"))
               | ~F.col("_old_genre").eqNullSafe(F.col("_new_genre")))
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(differs, "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("batch", "movieId", "change", "old_title", "new_title"))


CATALOGUE_CHANGES_SQL = f"""
WITH {BATCH_CATALOGUE_CTE},
pairs AS (
  SELECT coalesce(n.batch, o.batch + 1) AS batch, coalesce(n.movieId, o.movieId) AS movieId,
         o.title AS old_title, n.title AS new_title,
         CASE WHEN o.movieId IS NULL THEN 'added'
              WHEN n.movieId IS NULL THEN 'removed'
              WHEN o.title IS DISTINCT FROM n.title OR o.genre IS DISTINCT FROM n.genre
                THEN 'changed' END AS change
  FROM k n FULL OUTER JOIN k o ON n.batch = o.batch + 1 AND n.movieId = o.movieId)
SELECT batch, movieId, change, old_title, new_title FROM pairs
WHERE change IS NOT NULL
  AND batch > (SELECT min(batch) FROM catalogue_rows)
  AND batch <= (SELECT max(batch) FROM catalogue_rows)
"""
