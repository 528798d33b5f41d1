"""Per-batch vote statistics and scores of the staged rating batches.

Every job starts from the valid batch ratings (one row per batch and
(user, movie) key, the last one staged) and aggregates per movie with
map-side partial aggregation, so a movie holding a large share of the
ratings never lands whole in one task. Per-batch priors are one row per
batch; Spark's adaptive planner broadcasts them once it has seen their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.scoring import (DEFAULT_PRIOR_WEIGHT, weighted_rating_float32_udf,
                                       weighted_rating_from_mean)
from marquee.operators.batches import (batch_catalogue, batch_movie_totals, in_parts,
                                       valid_batch_ratings)
from marquee.operators.cleaning import parse_movie_lines
from marquee.operators.upserts import last_per_key
from marquee.plans.ingest import PARSED_MOVIE_LINES_CTE
from marquee.plans.sql_common import BATCH_CATALOGUE_CTE, VALID_BATCH_RATINGS_CTE
from marquee.plans.stored import movie_genres
from marquee.sources import tables


def _batch_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_batch_ratings(tables.staged_ratings(spark, tables_dir))


def vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of ratings per movie in each staged batch."""
    return batch_movie_totals(_batch_ratings(spark, tables_dir)).select(
        "batch", "movieId", "vote_sum", "vote_count")


VOTE_TOTALS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}
SELECT batch, movieId, sum(rating) AS vote_sum, count(*) AS vote_count
FROM r GROUP BY batch, movieId
"""


def per_batch_means(batch_ratings: DataFrame) -> DataFrame:
    """Per (batch, movieId): vote_count and vote_average."""
    return (batch_ratings.groupBy("batch", "movieId")
            .agg(F.count("rating").alias("vote_count"),
                 F.avg("rating").alias("vote_average")))


def vote_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count of ratings per movie in each staged batch."""
    return per_batch_means(_batch_ratings(spark, tables_dir)).select(
        "batch", "movieId", "vote_average", "vote_count")


VOTE_AVERAGES_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}
SELECT batch, movieId, avg(rating) AS vote_average, count(*) AS vote_count
FROM r GROUP BY batch, movieId
"""


def batch_priors(means: DataFrame) -> DataFrame:
    """Per batch: prior = the unweighted mean of its per-movie means."""
    return (means.groupBy("batch")
            .agg(F.avg("vote_average").alias("prior"),
                 F.count(F.lit(1)).alias("movies")))


def prior_from_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch, the prior used when that batch is scored alone."""
    return batch_priors(per_batch_means(_batch_ratings(spark, tables_dir)))


PRIOR_FROM_AVERAGES_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
means AS (SELECT batch, movieId, avg(rating) AS a FROM r GROUP BY batch, movieId)
SELECT batch, avg(a) AS prior, count(*) AS movies FROM means GROUP BY batch
"""


def score_each_batch(batch_ratings: DataFrame, m: float = DEFAULT_PRIOR_WEIGHT,
                     use_udf: bool = False) -> DataFrame:
    """Score movies on each batch alone: count, mean and weighted rating.

    The built-in expression is the default; ``use_udf`` swaps in the
    Arrow-batched pandas UDF that returns a 32-bit float.
    """
    means = per_batch_means(batch_ratings)
    scored = means.join(batch_priors(means).select("batch", "prior"), "batch")
    if use_udf:
        score = weighted_rating_float32_udf(m)("vote_count", "vote_average", "prior")
    else:
        score = weighted_rating_from_mean("vote_count", "vote_average", "prior", m)
    return scored.select("batch", "movieId", "vote_count", "vote_average",
                         score.alias("weighted_rating"))


def score_batch(spark: SparkSession, tables_dir: str,
                m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Score movies on each staged batch alone, ignoring stored history."""
    return score_each_batch(_batch_ratings(spark, tables_dir), m)


SCORE_BATCH_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
means AS (SELECT batch, movieId, count(*) AS vote_count, avg(rating) AS vote_average
          FROM r GROUP BY batch, movieId),
priors AS (SELECT batch, avg(vote_average) AS c FROM means GROUP BY batch)
SELECT batch, movieId, vote_count, vote_average,
       (vote_count * vote_average + 1000 * c) / (vote_count + 1000) AS weighted_rating
FROM means JOIN priors USING (batch)
"""


def weighted_rating_udf(spark: SparkSession, tables_dir: str,
                        m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """The per-batch score through the user-defined function, as a FLOAT."""
    return score_each_batch(_batch_ratings(spark, tables_dir), m, use_udf=True)


WEIGHTED_RATING_UDF_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
means AS (SELECT batch, movieId, count(*) AS vote_count, avg(rating) AS vote_average
          FROM r GROUP BY batch, movieId),
priors AS (SELECT batch, avg(vote_average) AS c FROM means GROUP BY batch)
SELECT batch, movieId, vote_count, vote_average,
       CAST((vote_count * vote_average + 1000 * c) / (vote_count + 1000) AS FLOAT)
         AS weighted_rating
FROM means JOIN priors USING (batch)
"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rating value occurs in each batch, and its share.

    The histogram has one row per (batch, value), so the per-batch total
    is a window over that small result, not over the ratings.
    """
    counts = (_batch_ratings(spark, tables_dir).groupBy("batch", "rating")
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("batch"))
    return counts.select("batch", "rating", "n", (F.col("n") / total).alias("share"))


RATING_HISTOGRAM_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}
SELECT batch, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY batch) AS share
FROM r GROUP BY batch, rating
"""


def join_catalogue_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's catalogue with that batch's vote statistics attached.

    Unrated movies keep null statistics; rated but uncatalogued ones drop.
    Ratings are reduced to one row per (batch, movie) before the join.
    """
    totals = batch_movie_totals(_batch_ratings(spark, tables_dir))
    catalogue = batch_catalogue(tables.catalogue_rows(spark, tables_dir))
    joined = catalogue.join(totals, ["batch", "movieId"], "left")
    average = F.try_divide(F.col("vote_sum"), F.col("vote_count").cast("double"))
    return joined.select("batch", "movieId", "title", "genre", "vote_count",
                         "vote_sum", average.alias("vote_average"))


JOIN_CATALOGUE_LEFT_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()},
t AS (SELECT batch, movieId, count(*) AS vote_count, sum(rating) AS vote_sum
      FROM r GROUP BY batch, movieId)
SELECT k.batch, k.movieId, k.title, k.genre, t.vote_count, t.vote_sum,
       t.vote_sum / t.vote_count AS vote_average
FROM k LEFT JOIN t ON k.batch = t.batch AND k.movieId = t.movieId
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, rated movies missing from that batch's catalogue.

    Their votes never reach the movie table. Ratings are aggregated per
    (batch, movie) first, so the anti-join compares movie-sized sides.
    """
    totals = (_batch_ratings(spark, tables_dir).groupBy("batch", "movieId")
              .agg(F.count(F.lit(1)).alias("n_ratings"),
                   F.sum("rating").alias("rating_sum")))
    catalogue = batch_catalogue(tables.catalogue_rows(spark, tables_dir))
    return totals.join(catalogue.select("batch", "movieId"), ["batch", "movieId"],
                       "left_anti")


ORPHAN_RATINGS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()}
SELECT r.batch, r.movieId, count(*) AS n_ratings, sum(r.rating) AS rating_sum
FROM r WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.batch = r.batch AND k.movieId = r.movieId)
GROUP BY r.batch, r.movieId
"""


def late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose time lies before what earlier batches already covered.

    The watermark of batch b is the greatest time in batches before b: a
    running maximum over a table of one row per batch.
    """
    r = _batch_ratings(spark, tables_dir)
    per_batch = r.groupBy("batch").agg(F.max("ts").alias("_max_ts"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch", F.max("_max_ts").over(earlier).alias("watermark"))
    late = (r.join(F.broadcast(marks), "batch")         # one row per batch
            .where(F.col("ts").isNotNull() & (F.col("ts") < F.col("watermark"))))
    lateness = F.expr("(unix_micros(watermark) - unix_micros(ts)) div 1000000")
    return late.select("seq", "batch", "movieId", "ts", lateness.alias("lateness_s"))


LATE_RATINGS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
per_batch AS (SELECT batch, max(ts) AS max_ts FROM r GROUP BY batch),
marks AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING
                                                         AND 1 PRECEDING) AS watermark
          FROM per_batch)
SELECT r.seq, r.batch, r.movieId, r.ts,
       CAST((epoch_us(m.watermark) - epoch_us(r.ts)) // 1000000 AS BIGINT) AS lateness_s
FROM r JOIN marks m USING (batch)
WHERE r.ts IS NOT NULL AND r.ts < m.watermark
"""


def rater_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user across all batches: volume, breadth, mean and active span."""
    r = valid_batch_ratings(in_parts(tables.staged_ratings(spark, tables_dir), "userId"))
    # A movie counts in the first batch in which the user rated it.
    first = F.min("batch").over(Window.partitionBy("userId", "movieId"))
    per_batch = (r.withColumn("new", (F.col("batch") == first).cast("int"))
                 .groupBy("userId", "batch")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("new").alias("new"),
                      F.sum("rating").alias("total"),
                      F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return (per_batch.groupBy("userId")
            .agg(F.sum("n").alias("n_ratings"),
                 F.sum("new").alias("n_movies"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating"),
                 F.min("first_ts").alias("first_ts"),
                 F.max("last_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_batches")))


RATER_ACTIVITY_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT batch) AS n_batches
FROM r GROUP BY userId
"""


def utc_month(ts_col: str = "ts"):
    """First day of the UTC calendar month of an instant, as a DATE.

    Computed from epoch seconds, so it does not depend on the session's
    time zone.
    """
    days = F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(86400)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def utc_year(ts_col: str = "ts"):
    """The UTC calendar year of an instant, whatever the session's time zone."""
    return F.year(utc_month(ts_col))


def monthly_movie_ratings(rows: DataFrame) -> DataFrame:
    """Per (movieId, month): count and sum of ratings with a time."""
    return (rows.where(F.col("ts").isNotNull())
            .groupBy("movieId", utc_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.sum("rating").alias("_sum")))


def ratings_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and month: count and mean, with running totals from the start.

    The running totals are a window per movie over its monthly rows, whose
    number is bounded by the months covered, not by the ratings.
    """
    monthly = monthly_movie_ratings(_batch_ratings(spark, tables_dir))
    upto = (Window.partitionBy("movieId").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, 0))
    cum_n = F.sum("n_ratings").over(upto)
    cum_sum = F.sum("_sum").over(upto)
    return monthly.select("movieId", "month", "n_ratings",
                          (F.col("_sum") / F.col("n_ratings")).alias("avg_rating"),
                          cum_n.alias("cum_ratings"), (cum_sum / cum_n).alias("cum_avg"))


RATINGS_OVER_TIME_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},
monthly AS (
  SELECT movieId, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS n, sum(rating) AS s
  FROM r WHERE ts IS NOT NULL GROUP BY ALL)
SELECT movieId, month, n AS n_ratings, s / n AS avg_rating,
       CAST(sum(n) OVER w AS BIGINT) AS cum_ratings, sum(s) OVER w / sum(n) OVER w AS cum_avg
FROM monthly
WINDOW w AS (PARTITION BY movieId ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def latest_movie_genres(catalogue_rows: DataFrame) -> DataFrame:
    """Each movie's genres from the last batch listing it: (movieId, genre)."""
    latest = last_per_key(batch_catalogue(catalogue_rows), ["movieId"], "batch", ["genre"])
    return movie_genres(latest).select("movieId", "genre").dropDuplicates()


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and UTC calendar year: ratings, their mean, and movies rated.

    Ratings are first reduced to one row per (movie, year), so the join
    with the genre table meets movie-sized inputs; a movie counts in every
    genre its latest catalogue listing names.
    """
    r = _batch_ratings(spark, tables_dir).where(F.col("ts").isNotNull())
    year = utc_year("ts")
    per_movie = (r.groupBy("movieId", year.alias("year"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    genres = latest_movie_genres(tables.catalogue_rows(spark, tables_dir))
    return (per_movie.join(genres, "movieId")
            .groupBy("genre", "year")
            .agg(F.sum("_n").alias("n_ratings"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("n_movies")))


GENRE_TRENDS_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()},
latest AS (
  SELECT movieId, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY batch DESC) AS pick FROM k)
  WHERE pick = 1),
g AS (
  SELECT DISTINCT movieId, trim(u.genre, ' ') AS genre
  FROM latest, unnest(string_split(latest.genre, '|')) AS u(genre)),
per_movie AS (
  SELECT movieId, year(ts AT TIME ZONE 'UTC') AS year, count(*) AS n, sum(rating) AS s
  FROM r WHERE ts IS NOT NULL GROUP BY ALL)
SELECT g.genre, CAST(p.year AS INTEGER) AS year, CAST(sum(p.n) AS BIGINT) AS n_ratings,
       sum(p.s) / sum(p.n) AS avg_rating, count(*) AS n_movies
FROM per_movie p JOIN g USING (movieId)
WHERE g.genre <> '' AND g.genre <> '(none)'
GROUP BY g.genre, p.year
"""


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid ratings, those whose movie the batch catalogues, and the share.

    A load health figure: votes for uncatalogued movies never reach the
    movie table. Ratings are reduced per (batch, movie) before the join.
    """
    totals = (_batch_ratings(spark, tables_dir).groupBy("batch", "movieId")
              .agg(F.count(F.lit(1)).alias("_n")))
    listed = batch_catalogue(tables.catalogue_rows(spark, tables_dir)).select(
        "batch", "movieId", F.lit(True).alias("_listed"))
    joined = totals.join(listed, ["batch", "movieId"], "left")
    covered = F.sum(F.when(F.col("_listed"), F.col("_n")).otherwise(0))
    return (joined.groupBy("batch")
            .agg(F.sum("_n").alias("ratings"), covered.alias("catalogued_ratings"))
            .withColumn("share", F.col("catalogued_ratings") / F.col("ratings")))


CATALOGUE_COVERAGE_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()}
SELECT r.batch, count(*) AS ratings,
       CAST(count(k.movieId) AS BIGINT) AS catalogued_ratings,
       count(k.movieId) / count(*) AS share
FROM r LEFT JOIN k ON r.batch = k.batch AND r.movieId = k.movieId
GROUP BY r.batch
"""


def rating_ages(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, movies rated and mean rating by a movie's age in years when rated.

    ``movies`` holds one row per movie, whose title ends with its year, as in
    "Name (1999)"; others are left out. Ratings are first reduced to a row per
    movie and year.
    """
    per_year = (ratings.where(F.col("ts").isNotNull())
                .groupBy("movieId", utc_year("ts").alias("year"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    released = F.regexp_extract("title", r"\((\d{4})\)$", 1)
    dated = movies.select("movieId", F.when(released != "", released).cast("int").alias("released"))
    return (per_year.join(dated.where(F.col("released").isNotNull()), "movieId")
            .groupBy((F.col("year") - F.col("released")).alias("age"))
            .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


def ratings_by_movie_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much, and how highly, movies are rated as they grow older."""
    listed = parse_movie_lines(tables.movie_lines(spark, tables_dir)).where(F.col("status") == "ok")
    return rating_ages(_batch_ratings(spark, tables_dir),
                       last_per_key(listed, ["movieId"], "line_id", ["title"]))


RATINGS_BY_MOVIE_AGE_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},{PARSED_MOVIE_LINES_CTE},
titles AS (SELECT movieId, arg_max(title, line_id) AS title FROM q WHERE status = 'ok' GROUP BY movieId),
dated AS (SELECT movieId, CAST(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) AS released
          FROM titles WHERE regexp_matches(title, '\\([0-9]{{4}}\\)$'))
SELECT CAST(year(ts AT TIME ZONE 'UTC') - released AS INTEGER) AS age, count(*) AS n_ratings,
       count(DISTINCT r.movieId) AS n_movies, avg(rating) AS avg_rating
FROM r JOIN dated ON r.movieId = dated.movieId WHERE ts IS NOT NULL GROUP BY 1
"""
