"""Reports over the stored movie and ratings tables.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The SQL constants state the same results in plain SQL over
tables registered under their names; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT, weighted_rating_from_totals
from marquee.operators.batches import stored_movies
from marquee.operators.ordinals import sorted_row_numbers
from marquee.plans.sql_common import STORED_MOVIES_CTE
from marquee.schemas import MOVIE_COLUMNS
from marquee.sources import tables

TOP_K = 50

# Prior over the stored table: mean of per-movie means of movies with votes.
STORED_PRIOR_CTE = """
prior AS (
  SELECT avg(vote_sum / vote_count) AS c, count(*) AS movies
  FROM s WHERE vote_count > 0)"""


def score_order() -> list[Column]:
    """Best score first, unscored movies last; ties by id, then title."""
    return [F.col("weighted_rating").desc_nulls_last(),
            F.col("movieId").asc_nulls_last(),
            F.col("title").asc_nulls_last()]


def _with_top_k_rank(df: DataFrame, order: list[Column], k: int, rank_type: str = "int"
                     ) -> DataFrame:
    """First k rows of ``order`` with rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged into one
    task, so at most k rows per partition ever move; the rank window then
    runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))
                          .cast(rank_type))


def top_by_score(movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best movies of a movie table by weighted rating, with rank."""
    ranked = _with_top_k_rank(movies, score_order(), k)
    return ranked.select("rank", *MOVIE_COLUMNS).orderBy("rank")


def top_movies(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The flagship view: the 50 best stored movies by weighted rating.

    Stored values are shown as they are; nothing is recomputed.
    """
    return top_by_score(tables.movie_state(spark, tables_dir), k)


TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST,
                                        movieId ASC NULLS LAST, title ASC NULLS LAST)
            AS INTEGER) AS rank,
       movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
FROM movie_state
QUALIFY rank <= {TOP_K}
"""


def sort_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored movie table ordered by score, numbered from 1."""
    movies = tables.movie_state(spark, tables_dir)
    # Every column takes part in the order, so equal rows are interchangeable.
    order = score_order() + [F.col(c).asc_nulls_last() for c in
                             ("genre", "vote_average", "vote_count", "vote_sum")]
    ranked = sorted_row_numbers(movies, order, "rank")
    return ranked.select("rank", *MOVIE_COLUMNS).orderBy("rank")


SORT_BY_SCORE_SQL = """
SELECT row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST,
                                   movieId ASC NULLS LAST, title ASC NULLS LAST) AS rank,
       movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
FROM movie_state
"""


def most_popular(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k stored movies with the most votes."""
    s = stored_movies(tables.movie_state(spark, tables_dir))
    order = [F.col("vote_count").desc_nulls_last(), F.col("movieId").asc()]
    return (_with_top_k_rank(s, order, k)
            .select("rank", "movieId", "title", "vote_count", "vote_average")
            .orderBy("rank"))


MOST_POPULAR_SQL = f"""
WITH {STORED_MOVIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY vote_count DESC NULLS LAST, movieId) AS INTEGER)
         AS rank, movieId, title, vote_count, vote_average
FROM s
QUALIFY rank <= {TOP_K}
"""


def highest_rated(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                  min_votes: int = 100) -> DataFrame:
    """The k stored movies with the best plain mean among those with enough votes."""
    s = stored_movies(tables.movie_state(spark, tables_dir))
    eligible = s.where((F.col("vote_count") >= min_votes)
                       & F.col("vote_average").isNotNull())
    order = [F.col("vote_average").desc(), F.col("vote_count").desc(),
             F.col("movieId").asc()]
    return (_with_top_k_rank(eligible, order, k)
            .select("rank", "movieId", "title", "vote_average", "vote_count")
            .orderBy("rank"))


HIGHEST_RATED_SQL = f"""
WITH {STORED_MOVIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY vote_average DESC, vote_count DESC, movieId)
            AS INTEGER) AS rank, movieId, title, vote_average, vote_count
FROM s
WHERE vote_count >= 100 AND vote_average IS NOT NULL
QUALIFY rank <= {TOP_K}
"""


def stored_prior(s: DataFrame) -> DataFrame:
    """One row: the mean of sum/count over movies with votes, and how many."""
    mean = F.col("vote_sum") / F.col("vote_count")
    return (s.where(F.col("vote_count") > 0)
            .agg(F.avg(mean).alias("prior"), F.count(mean).alias("movies")))


def prior_from_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prior the stored movie table implies, and how many movies it averages."""
    return stored_prior(stored_movies(tables.movie_state(spark, tables_dir)))


PRIOR_FROM_TOTALS_SQL = f"""
WITH {STORED_MOVIES_CTE}
SELECT avg(vote_sum / vote_count) AS prior, count(vote_sum / vote_count) AS movies
FROM s WHERE vote_count > 0
"""


def rescore_stored_movies(spark: SparkSession, tables_dir: str,
                          m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Recompute every stored movie's score from its totals and the table's prior."""
    s = stored_movies(tables.movie_state(spark, tables_dir))
    prior = stored_prior(s).select("prior").scalar()
    return s.select("movieId", "vote_count",
                    weighted_rating_from_totals("vote_sum", "vote_count", prior, m)
                    .alias("weighted_rating"))


RESCORE_STORED_MOVIES_SQL = f"""
WITH {STORED_MOVIES_CTE}, {STORED_PRIOR_CTE.strip()}
SELECT movieId, vote_count,
       CASE WHEN vote_count > 0
            THEN (vote_sum + 1000 * prior.c) / (vote_count + 1000) END AS weighted_rating
FROM s, prior
"""

PRIOR_WEIGHTS = (10, 100, 1000)


def scores_by_prior_weight(spark: SparkSession, tables_dir: str,
                           weights: tuple[int, ...] = PRIOR_WEIGHTS) -> DataFrame:
    """Each voted movie's score at several smoothing weights m."""
    s = stored_movies(tables.movie_state(spark, tables_dir))
    prior = stored_prior(s).select("prior").scalar()
    voted = (s.where(F.col("vote_count") > 0)
             .withColumn("prior", prior)
             .withColumn("m", F.explode(F.array(*[F.lit(int(w)) for w in weights]))))
    score = ((F.col("vote_sum") + F.col("m").cast("double") * F.col("prior"))
             / (F.col("vote_count").cast("double") + F.col("m").cast("double")))
    return voted.select("movieId", "m", score.alias("weighted_rating"))


SCORES_BY_PRIOR_WEIGHT_SQL = f"""
WITH {STORED_MOVIES_CTE}, {STORED_PRIOR_CTE.strip()}
SELECT movieId, CAST(w.m AS INTEGER) AS m,
       (vote_sum + w.m * prior.c) / (vote_count + w.m) AS weighted_rating
FROM s, prior, (VALUES (10), (100), (1000)) AS w(m)
WHERE vote_count > 0
"""

GENRES_PER_LIST_SEPARATOR = "|"
NO_GENRE = "(none)"


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie, genre): the genre list split at '|' and trimmed."""
    parts = F.split(F.col("genre"), r"\|", -1)
    exploded = movies.withColumn("_g", F.explode(parts))
    genre = F.trim(F.col("_g"))
    return (exploded.withColumn("_g", genre)
            .where((F.col("_g") != "") & (F.col("_g") != NO_GENRE))
            .drop("genre").withColumnRenamed("_g", "genre"))


def top_movies_by_genre(spark: SparkSession, tables_dir: str, k: int = 10
                        ) -> DataFrame:
    """The k best stored movies of each genre by weighted rating.

    Spark applies the rank limit per partition before the shuffle, so each
    genre moves at most k rows per partition, however many movies it holds.
    """
    s = stored_movies(tables.movie_state(spark, tables_dir))
    scored = movie_genres(s.where(F.col("weighted_rating").isNotNull()))
    # A movie listing one genre twice counts once in that genre.
    scored = scored.dropDuplicates(["genre", "movieId"])
    per_genre = Window.partitionBy("genre").orderBy(F.col("weighted_rating").desc(),
                                                    F.col("movieId").asc())
    return (scored.withColumn("rank", F.row_number().over(per_genre).cast("int"))
            .where(F.col("rank") <= k)
            .select("genre", "rank", "movieId", "title", "weighted_rating"))


TOP_MOVIES_BY_GENRE_SQL = f"""
WITH {STORED_MOVIES_CTE},
g AS (
  SELECT DISTINCT trim(u.genre, ' ') AS genre, movieId, title, weighted_rating
  FROM s, unnest(string_split(s.genre, '|')) AS u(genre)
  WHERE weighted_rating IS NOT NULL)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre
                                      ORDER BY weighted_rating DESC, movieId) AS INTEGER)
         AS rank, movieId, title, weighted_rating
FROM g
WHERE genre <> '' AND genre <> '(none)'
QUALIFY rank <= 10
"""


def vote_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vote count against the rows the ratings table holds, per movie.

    The ratings table is aggregated per movie before the join, so only one
    row per (partition, movie) is shuffled.
    """
    s = stored_movies(tables.movie_state(spark, tables_dir)).select(
        "movieId", F.col("vote_count").alias("_stored"))
    held = (tables.rating_state(spark, tables_dir).groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("table_count")))
    joined = s.join(held, "movieId", "full")
    stored = F.coalesce(F.col("_stored"), F.lit(0)).cast("long")
    table = F.coalesce(F.col("table_count"), F.lit(0)).cast("long")
    return joined.select("movieId", stored.alias("stored_count"),
                         table.alias("table_count"), (stored - table).alias("drift"))


VOTE_DRIFT_SQL = f"""
WITH {STORED_MOVIES_CTE},
held AS (SELECT movieId, count(*) AS n FROM rating_state GROUP BY movieId)
SELECT coalesce(s.movieId, held.movieId) AS movieId,
       CAST(coalesce(s.vote_count, 0) AS BIGINT) AS stored_count,
       CAST(coalesce(held.n, 0) AS BIGINT) AS table_count,
       CAST(coalesce(s.vote_count, 0) - coalesce(held.n, 0) AS BIGINT) AS drift
FROM s FULL OUTER JOIN held ON s.movieId = held.movieId
"""
