"""What the stored tables held after each batch of an additive load.

The store keeps every committed version, so reports on the course of a load
read the tables as they stood instead of running the load again up to there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.batches import stored_movies
from marquee.plans.refresh import (LOAD_BATCHES, MOVIE_COLUMNS_SQL, additive_load_sql, batch_numbers,
                                   load_batches, refreshed, start_store)
from marquee.plans.stored import TOP_K, top_by_score
from marquee.schemas import MOVIE_COLUMNS
from marquee.sources import tables
from marquee.sources.store import TableStore


def load_in_two_runs(spark: SparkSession, tables_dir: str, stop_after: int) -> TableStore:
    """The additive load stopped after a batch and resumed by a run that only knows the folder."""
    staged, catalogue = tables.staged_ratings(spark, tables_dir), tables.catalogue_rows(spark, tables_dir)
    root = start_store(spark, tables_dir, "two-runs").root
    first = [b for b in batch_numbers(staged, catalogue) if b <= stop_after]
    load_batches(TableStore(spark, root), staged, catalogue, batches=first, ratings="each",
                 quarantine_dir=f"{root}/quarantine/first-run")
    resumed = TableStore(spark, root)
    load_batches(resumed, staged, catalogue, ratings="each",
                 quarantine_dir=f"{root}/quarantine/second-run")
    return resumed


def tables_after_batches(store: TableStore) -> DataFrame:
    """Per batch and movie, its row in the movie table and its rows in the ratings table.

    Both are as they stood after the batch, for a store whose load wrote the
    ratings table with each batch. Ratings are summed per movie before they
    meet the movie table.
    """
    spark, parts = store.spark, []
    for batch, commit in store.after_batches().items():
        if batch:
            rating = F.when(~F.isnan("rating"), F.col("rating"))
            held = (spark.read.parquet(commit.ratings).groupBy("movieId")
                    .agg(F.count(F.lit(1)).alias("rating_rows"), F.sum(rating).alias("rating_total")))
            both = spark.read.parquet(commit.movies).join(held, "movieId", "full")
            parts.append(both.where(F.col("movieId").isNotNull()).select(
                F.lit(batch).alias("batch"), *MOVIE_COLUMNS,
                F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"), "rating_total"))
    return reduce(DataFrame.unionByName, parts)


def rerun_partial_restart(spark: SparkSession, tables_dir: str, stop_after: int = 3) -> DataFrame:
    """Both tables after each batch of a load that stopped once and was resumed."""
    return tables_after_batches(load_in_two_runs(spark, tables_dir, stop_after))


_RATINGS_AFTER = """
last{b} AS (SELECT userId, movieId, arg_max(rating, batch) AS rating FROM r WHERE batch <= {b}
            GROUP BY userId, movieId),
after{b} AS (
  SELECT movieId, count(*) AS rating_rows, sum(rating) FILTER (NOT isnan(rating)) AS rating_total
  FROM (
    SELECT t.movieId, coalesce(src.rating, t.rating) AS rating
    FROM rating_state t LEFT JOIN last{b} src ON t.userId = src.userId AND t.movieId = src.movieId
    UNION ALL
    SELECT movieId, rating FROM last{b} src
    WHERE NOT EXISTS (SELECT 1 FROM rating_state t
                      WHERE t.userId = src.userId AND t.movieId = src.movieId))
  GROUP BY movieId)"""

_BOTH_TABLES = f"""
SELECT {{b}} AS batch, {MOVIE_COLUMNS_SQL}, coalesce(rating_rows, 0) AS rating_rows, rating_total
FROM s{{b}} FULL OUTER JOIN after{{b}} USING (movieId)"""

RERUN_PARTIAL_RESTART_SQL = ",".join(
    [additive_load_sql(), *[_RATINGS_AFTER.format(b=b) for b in LOAD_BATCHES]]) + "\nUNION ALL\n".join(
    _BOTH_TABLES.format(b=b) for b in LOAD_BATCHES)


def ranking_changes(versions: dict[int, DataFrame], k: int = TOP_K) -> DataFrame:
    """Per version but the first, the k best movies before and after it, with both ranks.

    ``versions`` maps batch numbers to movie tables, oldest first. Title and
    score are those of the newer table, which holds every movie of the older.
    """
    batches = list(versions)

    def ranked(shown: list[int], rank: str, of: list[int]) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            top_by_score(versions[v], k).select(F.lit(b).alias("batch"), "movieId",
                                                F.col("rank").cast("int").alias(rank))
            for b, v in zip(shown, of)])

    later = batches[1:]
    moved = ranked(later, "old_rank", batches[:-1]).join(
        ranked(later, "new_rank", later), ["batch", "movieId"], "full")
    now = reduce(DataFrame.unionByName, [
        versions[b].select(F.lit(b).alias("batch"), "movieId", "title", "weighted_rating") for b in later])
    # Two times k rows per version at most.
    return (now.join(F.broadcast(moved), ["batch", "movieId"])
            .select("batch", "movieId", "title", "old_rank", "new_rank", "weighted_rating"))


def ranking_movers(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """After each batch, the movies that enter, leave or move within the k best."""
    store, _ = refreshed(spark, tables_dir, "additive", ratings="never")
    versions = {b: spark.read.parquet(c.movies) for b, c in store.after_batches().items()}
    versions[0] = stored_movies(versions[0])
    return ranking_changes(versions, k)


_TOP = f"""
top{{b}} AS (SELECT movieId, CAST(row_number() OVER (
               ORDER BY weighted_rating DESC NULLS LAST, movieId) AS INTEGER) AS rank
             FROM s{{b}} QUALIFY rank <= {TOP_K})"""

_MOVED = """
SELECT {b} AS batch, movieId, s.title, old.rank AS old_rank, new.rank AS new_rank, s.weighted_rating
FROM top{p} old FULL OUTER JOIN top{b} new USING (movieId) JOIN s{b} s USING (movieId)"""

RANKING_MOVERS_SQL = ",".join(
    [additive_load_sql(), *[_TOP.format(b=b) for b in (0, *LOAD_BATCHES)]]) + "\nUNION ALL\n".join(
    _MOVED.format(b=b, p=b - 1) for b in LOAD_BATCHES)
