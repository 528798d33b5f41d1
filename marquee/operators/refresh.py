"""One load step of the movie table, in each refresh mode.

* additive: add the batch's per-movie sums and counts to the stored
  totals, take the prior over the accumulated means and rescore;
* batch: score the batch alone, ignoring history, to 32-bit float;
* recompute: score every movie from the whole upserted ratings table,
  which is safe to replay.

In every mode the batch's catalogue rows replace the matching movie rows
and movies absent from that catalogue keep their row. Ratings are reduced
to per-movie totals before any join, so after the first aggregation every
join is between movie-sized sides. The prior is a one-row scalar subquery,
planned lazily with the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.scoring import (DEFAULT_PRIOR_WEIGHT, average_from_totals,
                                       weighted_rating_float32_udf, weighted_rating_from_mean,
                                       weighted_rating_from_totals)
from marquee.operators.batches import stored_movies
from marquee.operators.upserts import upsert
from marquee.schemas import MOVIE_COLUMNS, MOVIE_COLUMNS_BATCH_MODE


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: sum and count of the given ratings."""
    return (ratings.groupBy("movieId")
            .agg(F.sum("rating").alias("vote_sum"), F.count("rating").alias("vote_count")))


def accumulate(stored: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Stored totals plus new ones per movie, a missing side counting as zero.

    Both sides hold one row per movie, so the full outer join is between
    movie-sized inputs. Adds vote_average (null when the count is 0).
    """
    s = stored.select("movieId", F.col("vote_sum").alias("_s_sum"),
                      F.col("vote_count").alias("_s_count"))
    n = new_totals.select("movieId", F.col("vote_sum").alias("_n_sum"),
                          F.col("vote_count").alias("_n_count"))
    joined = s.join(n, "movieId", "full")
    vote_sum = (F.coalesce(F.col("_s_sum"), F.lit(0.0))
                + F.coalesce(F.col("_n_sum"), F.lit(0.0)))
    vote_count = (F.coalesce(F.col("_s_count"), F.lit(0)).cast("long")
                  + F.coalesce(F.col("_n_count"), F.lit(0)).cast("long"))
    return (joined.select("movieId", vote_sum.alias("vote_sum"),
                          vote_count.alias("vote_count"))
            .withColumn("vote_average", average_from_totals("vote_sum", "vote_count")))


def prior_of(totals: DataFrame):
    """The prior as a scalar subquery: mean vote_average of movies with votes.

    The last digits of a mean depend on the order in which tasks add up. They
    are rounded away, so that equal tables give equal scores on every run.
    """
    return totals.agg(F.round(F.avg("vote_average"), 12)).scalar()


def score_totals(totals: DataFrame, m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Totals with weighted_rating against the prior over these totals."""
    prior = prior_of(totals)
    return totals.withColumn(
        "weighted_rating", weighted_rating_from_totals("vote_sum", "vote_count", prior, m))


def replace_catalogued(movies: DataFrame, catalogued_rows: DataFrame) -> DataFrame:
    """Movie rows whose id the batch catalogue lacks, plus the catalogued rows."""
    keep = movies.join(catalogued_rows.select("movieId"), "movieId", "left_anti")
    return keep.unionByName(catalogued_rows.select(*movies.columns))


def additive_step(movies: DataFrame, batch_ratings: DataFrame, catalogue: DataFrame,
                  m: float = DEFAULT_PRIOR_WEIGHT, unique: bool = False,
                  hold: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The movie table after one additive batch.

    ``movies`` is the current table, reduced here to one row per movieId
    unless ``unique`` says it already is (as every table a step writes);
    ``batch_ratings`` the batch's valid ratings; ``catalogue`` the batch's
    catalogue (movieId, title, genre). ``hold`` is given each table that the
    step reads twice, and may keep it in memory.
    """
    s = hold((movies if unique else stored_movies(movies)).select(*MOVIE_COLUMNS))
    catalogue = hold(catalogue)
    scored = score_totals(hold(accumulate(s, movie_totals(batch_ratings))), m)
    catalogued = (catalogue.select("movieId", "title", "genre")
                  .join(scored, "movieId", "left")
                  .select(*MOVIE_COLUMNS))
    return replace_catalogued(s, catalogued)


def batch_mode_step(movies: DataFrame, batch_ratings: DataFrame, catalogue: DataFrame,
                    m: float = DEFAULT_PRIOR_WEIGHT, use_udf: bool = False) -> DataFrame:
    """The batch-mode movie table after one batch scored alone.

    The score is rounded to the nearest 32-bit float, by a built-in cast or
    by the opt-in pandas UDF.
    """
    means = (batch_ratings.groupBy("movieId")
             .agg(F.count("rating").alias("vote_count"),
                  F.avg("rating").alias("vote_average")))
    prior = means.agg(F.avg("vote_average")).scalar()
    if use_udf:
        score = weighted_rating_float32_udf(m)("vote_count", "vote_average", prior)
    else:
        score = weighted_rating_from_mean("vote_count", "vote_average", prior, m).cast("float")
    scored = means.withColumn("weighted_rating", score.cast("double"))
    catalogued = (catalogue.select("movieId", "title", "genre")
                  .join(scored, "movieId", "left")
                  .select(*MOVIE_COLUMNS_BATCH_MODE))
    return replace_catalogued(movies.select(*MOVIE_COLUMNS_BATCH_MODE), catalogued)


def recompute_scores(catalogue: DataFrame, ratings: DataFrame,
                     m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Every movie scored from the whole ratings table.

    ``catalogue`` holds one (movieId, title, genre) row per movie. NaN
    ratings are left out; the prior covers every rated movie, catalogued
    or not. Movies without votes get four nulls.
    """
    totals = movie_totals(ratings.where(~F.isnan("rating"))).withColumn(
        "vote_average", average_from_totals("vote_sum", "vote_count"))
    scored = score_totals(totals, m)
    return (catalogue.select("movieId", "title", "genre")
            .join(scored, "movieId", "left").select(*MOVIE_COLUMNS))


def recompute_catalogue(movies: DataFrame, catalogue: DataFrame, unique: bool = False
                        ) -> DataFrame:
    """Movie ids with the title and genre of their latest listing."""
    current = (movies if unique else stored_movies(movies)).select("movieId", "title", "genre")
    return upsert(current, catalogue.select("movieId", "title", "genre"), ["movieId"])
