"""What kinds of movies each user rates, and how highly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.batches import stored_movies
from marquee.plans.sql_common import STORED_MOVIES_CTE
from marquee.plans.stored import movie_genres
from marquee.sources import tables


def genre_taste(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre, movies rated and their mean, beside the user's mean over all movies.

    A movie that a user rated several times counts once, with its mean
    rating. It counts in each of its genres, and in the user's mean also if it
    has none. Every rating meets its movie's genres in the task that holds it
    and is summed there, so that what is shuffled is a row per user and genre.
    """
    own = (ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
           .groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")))
    genres = (movie_genres(movies.select("movieId", "genre")).groupBy("movieId")
              .agg(F.collect_set("genre").alias("genres")))
    # A null genre stands for all movies of the user.
    everything = F.array(F.lit(None).cast("string"))
    counted = own.join(genres, "movieId", "left").select(
        "userId", "rating", F.explode(F.concat(F.coalesce("genres", F.array().cast("array<string>")),
                                               everything)).alias("genre"))
    sums = counted.groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_movies"), F.avg("rating").alias("avg_rating"))
    user_avg = F.max(F.when(F.col("genre").isNull(), F.col("avg_rating"))).over(Window.partitionBy("userId"))
    return (sums.withColumn("user_avg", user_avg).where(F.col("genre").isNotNull())
            .select("userId", "genre", "n_movies", "avg_rating", "user_avg"))


def user_genre_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's taste by genre, from the stored ratings and movies."""
    return genre_taste(tables.rating_state(spark, tables_dir),
                       stored_movies(tables.movie_state(spark, tables_dir)))


USER_GENRE_TASTE_SQL = f"""
WITH {STORED_MOVIES_CTE},
own AS (SELECT userId, movieId, avg(rating) AS rating FROM rating_state WHERE NOT isnan(rating)
        GROUP BY userId, movieId),
g AS (SELECT DISTINCT movieId, trim(u.genre, ' ') AS genre
      FROM s, unnest(string_split(s.genre, '|')) AS u(genre)),
means AS (SELECT userId, avg(rating) AS user_avg FROM own GROUP BY userId)
SELECT own.userId, g.genre, count(*) AS n_movies, avg(own.rating) AS avg_rating,
       any_value(means.user_avg) AS user_avg
FROM own JOIN g ON own.movieId = g.movieId JOIN means ON own.userId = means.userId
WHERE g.genre <> '' AND g.genre <> '(none)'
GROUP BY own.userId, g.genre
"""
