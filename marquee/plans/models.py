"""Rating models fitted on the stored ratings table.

Baseline biases: each rating is modelled as mu + b_user + b_movie, with
the biases minimising the squared error plus ``reg`` times their squared
sizes. For fixed movie biases the best user biases have a closed form,
and the other way round, so the fit alternates the two (block coordinate
descent on a strictly convex quadratic, which converges to the unique
minimiser). Each half-step is a join and a per-key aggregation. The
observations are held twice, partitioned by user and by movie, so that
biases travel to them and only partial sums are shuffled. Each iteration's
biases are checkpointed to the shared folder, so lineage stays short and a
lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.batches import in_parts, stored_movies, valid_batch_ratings
from marquee.plans.sql_common import STORED_MOVIES_CTE, VALID_BATCH_RATINGS_CTE
from marquee.session import checkpoint_root
from marquee.sources import tables

BIAS_REGULARISATION = 10.0


def _half_step(obs: DataFrame, other: DataFrame, other_key: str, key: str, reg: float
               ) -> DataFrame:
    """Best biases for ``key`` given those of ``other_key``, by which ``obs`` is partitioned."""
    residual = F.col("rating") - F.col("mu") - F.coalesce(F.col("_other"), F.lit(0.0))
    joined = obs.join(other.select(other_key, F.col("bias").alias("_other")),
                      other_key, "left")
    return (joined.groupBy(key)
            .agg((F.sum(residual) / (F.count(F.lit(1)) + F.lit(reg))).alias("bias")))


def fit_baseline_biases(ratings: DataFrame, reg: float = BIAS_REGULARISATION,
                        tolerance: float = 1e-7, max_iterations: int = 500
                        ) -> tuple[DataFrame, DataFrame, float]:
    """User biases, movie biases and mu for the observations in ``ratings``.

    Stops when no bias moves by more than ``tolerance`` in an iteration.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    obs = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")).select(
        "userId", "movieId", "rating")
    mu = obs.agg(F.avg("rating")).first()[0]
    obs = obs.withColumn("mu", F.lit(mu))
    by_user, by_movie = (in_parts(obs, key).persist(StorageLevel.MEMORY_AND_DISK)
                         for key in ("userId", "movieId"))
    movie_bias = by_movie.select("movieId").distinct().withColumn("bias", F.lit(0.0))
    user_bias = None
    for _ in range(max_iterations):
        new_user = _half_step(by_movie, movie_bias, "movieId", "userId", reg).checkpoint()
        new_movie = _half_step(by_user, new_user, "userId", "movieId", reg).checkpoint()
        moved = (new_movie.join(movie_bias.withColumnRenamed("bias", "_old"), "movieId")
                 .agg(F.max(F.abs(F.col("bias") - F.col("_old")))).first()[0])
        if user_bias is not None:
            moved_u = (new_user.join(user_bias.withColumnRenamed("bias", "_old"), "userId")
                       .agg(F.max(F.abs(F.col("bias") - F.col("_old")))).first()[0])
            moved = max(moved or 0.0, moved_u or 0.0)
        user_bias, movie_bias = new_user, new_movie
        if moved is None or moved < tolerance:
            break
    else:
        by_user.unpersist()
        by_movie.unpersist()
        raise RuntimeError(f"biases still move by {moved:g} after {max_iterations} iterations")
    by_user.unpersist()
    by_movie.unpersist()
    return user_bias, movie_bias, mu


def rating_baseline_biases(spark: SparkSession, tables_dir: str,
                           reg: float = BIAS_REGULARISATION) -> DataFrame:
    """Per-user and per-movie rating biases around the global mean."""
    ratings = tables.rating_state(spark, tables_dir)
    users, movies, mu = fit_baseline_biases(ratings, reg)
    obs = ratings.where(~F.isnan("rating"))
    n_user = obs.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    n_movie = obs.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    user_rows = users.join(n_user, "userId").select(
        F.lit("user").alias("kind"), F.col("userId").alias("id"), "bias", "n")
    movie_rows = movies.join(n_movie, "movieId").select(
        F.lit("movie").alias("kind"), F.col("movieId").alias("id"), "bias", "n")
    return user_rows.unionByName(movie_rows).withColumn("mu", F.lit(mu))


def prediction_errors(ratings: DataFrame, users: DataFrame, movies: DataFrame, mu: float) -> DataFrame:
    """Per batch, how far ratings lie from mu + b_user + b_movie; unknown biases count as 0.

    ``n_known`` counts the ratings whose user and movie the fit has both seen,
    and ``base_rmse`` is the error of predicting mu for all.
    """
    by_user = users.select("userId", F.col("bias").alias("b_user"))
    by_movie = movies.select("movieId", F.col("bias").alias("b_movie"))
    joined = ratings.join(by_user, "userId", "left").join(by_movie, "movieId", "left")
    off = F.col("rating") - F.lit(mu)
    error = off - F.coalesce("b_user", F.lit(0.0)) - F.coalesce("b_movie", F.lit(0.0))
    return joined.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.col("b_user") + F.col("b_movie")).alias("n_known"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(off * off)).alias("base_rmse"))


def bias_prediction_error(spark: SparkSession, tables_dir: str,
                          reg: float = BIAS_REGULARISATION) -> DataFrame:
    """How well biases fitted on the stored ratings predict each later batch."""
    fit = fit_baseline_biases(tables.rating_state(spark, tables_dir), reg)
    staged = in_parts(tables.staged_ratings(spark, tables_dir), "userId")
    return prediction_errors(valid_batch_ratings(staged), *fit)


def errors_by_prior_weight(movies: DataFrame, ratings: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Per batch and weight m, how well weighted ratings from earlier votes predict its ratings.

    ``movies`` holds one row per movie with the totals before the first batch.
    Ratings are reduced to their number, sum and sum of squares per batch and
    movie, which give the squared error of any prediction for the movie.
    """
    held = ratings.groupBy("batch", "movieId").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    batches = [r[0] for r in held.select("batch").distinct().collect()]
    start = movies.select(F.lit(None).cast("int").alias("batch"), "movieId",
                          F.coalesce("vote_count", F.lit(0)).cast("long").alias("n"),
                          F.coalesce("vote_sum", F.lit(0.0)).alias("total"))
    # Each batch's votes count toward all later ones.
    later = F.filter(F.array(*map(F.lit, batches)).cast("array<int>"),
                     lambda b: F.col("batch").isNull() | (b > F.col("batch")))
    before = (start.unionByName(held.select("batch", "movieId", "n", "total"))
              .select(F.explode(later).alias("batch"), "movieId", "n", "total")
              .groupBy("batch", "movieId").agg(F.sum("n").alias("votes"), F.sum("total").alias("vote_sum")))
    priors = before.where("votes > 0").groupBy("batch").agg(
        F.avg(F.col("vote_sum") / F.col("votes")).alias("prior"))
    votes, vote_sum = F.coalesce("votes", F.lit(0)), F.coalesce("vote_sum", F.lit(0.0))
    guess = F.when(votes > 0, (vote_sum + F.col("m") * F.col("prior")) / (votes + F.col("m"))
                   ).otherwise(F.col("prior"))
    rows = (held.join(before, ["batch", "movieId"], "left").join(priors, "batch", "left")
            .withColumn("m", F.explode(F.array(*map(F.lit, weights)))).withColumn("guess", guess))
    error = F.col("squares") - 2 * F.col("guess") * F.col("total") + F.col("n") * F.col("guess") ** 2
    return rows.groupBy("batch", "m").agg(F.sum("n").alias("n"), F.sum(error).alias("error")).select(
        "batch", "m", "n", F.sqrt(F.greatest(F.col("error"), F.lit(0.0)) / F.col("n")).alias("rmse"))


def prior_weight_error(spark: SparkSession, tables_dir: str,
                       weights: tuple[int, ...] = (1, 10, 100, 1000, 10000)) -> DataFrame:
    """The error of several smoothing weights on each staged batch, to choose one."""
    return errors_by_prior_weight(stored_movies(tables.movie_state(spark, tables_dir)),
                                  valid_batch_ratings(tables.staged_ratings(spark, tables_dir)), weights)


PRIOR_WEIGHT_ERROR_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE},{STORED_MOVIES_CTE},
b AS (SELECT DISTINCT batch FROM r),
votes AS (SELECT 0 AS batch, movieId, coalesce(vote_count, 0) AS n, coalesce(vote_sum, 0) AS total FROM s
          UNION ALL SELECT batch, movieId, count(*), sum(rating) FROM r GROUP BY batch, movieId),
before AS (SELECT b.batch, movieId, sum(n) AS n, sum(total) AS total
           FROM b JOIN votes ON votes.batch < b.batch GROUP BY b.batch, movieId HAVING sum(n) > 0),
c AS (SELECT batch, avg(total / n) AS c FROM before GROUP BY batch),
guesses AS (
  SELECT r.batch, w.m, r.rating,
         CASE WHEN x.n IS NULL THEN c.c ELSE (x.total + w.m * c.c) / (x.n + w.m) END AS guess
  FROM r CROSS JOIN (VALUES (1), (10), (100), (1000), (10000)) AS w(m)
  LEFT JOIN c ON c.batch = r.batch
  LEFT JOIN before x ON x.batch = r.batch AND x.movieId = r.movieId)
SELECT batch, m, count(*) AS n, sqrt(avg((rating - guess) ** 2)) AS rmse FROM guesses GROUP BY batch, m
"""
