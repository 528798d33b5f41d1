"""Upserts of the movie and ratings tables as DataFrame joins.

An upsert replaces every target row whose key matches a source row with
that source row (source nulls overwrite; repeated target rows are each
replaced) and inserts source rows whose key the target lacks. Nothing is
deleted, and null keys never match.

It is built from a left join:

* target LEFT JOIN source on the key: the source side has one row per key,
  so adaptive execution may split a hot target key across tasks;
* the keys that join matched are at most the source's, so the inserts are
  the source LEFT ANTI JOIN those keys.

Spark broadcasts a small source to where the target lies. A large one makes
it shuffle the target for each of the two joins; callers that know the source
is large ask for one FULL OUTER JOIN instead, which shuffles both sides once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_KEY = ["userId", "movieId"]
MOVIE_KEY = ["movieId"]
LARGE_SOURCE = 300_000      # ratings; Spark broadcasts fewer by default


class DuplicateSourceKeys(ValueError):
    """An upsert source holds two rows for one key."""


def require_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Fail when any key occurs twice in the source (one small action)."""
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateSourceKeys(f"upsert source repeats key {repeated[0].asDict()}")


def match_flags(target: DataFrame, source: DataFrame, keys: list[str], how: str = "left"
                ) -> DataFrame:
    """Target rows with the matching source row's columns prefixed ``_new_``
    and ``_matched`` set where a source row has the same key."""
    renamed = source.select(*keys, *[F.col(c).alias(f"_new_{c}")
                                     for c in source.columns if c not in keys],
                            F.lit(True).alias("_matched"))
    return target.join(renamed, keys, how)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], large: bool = False
           ) -> DataFrame:
    """The target after upserting ``source`` on ``keys``; columns of the target.

    ``large`` says that the source is too large to broadcast; it changes no result.
    """
    columns = target.columns
    values = [c for c in columns if c not in keys]
    flagged = match_flags(target, source.select(*columns), keys, "full" if large else "left")
    updated = flagged.select(*keys, *[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in values]).select(*columns)
    if large:
        return updated
    matched = flagged.where(F.col("_matched")).select(*keys).distinct()
    inserted = source.select(*columns).join(matched, keys, "left_anti")
    return updated.unionByName(inserted)


def upsert_ratings(target: DataFrame, source: DataFrame, check_unique: bool = True,
                   large: bool = False) -> DataFrame:
    """Ratings table after upserting a batch on (userId, movieId).

    A source that repeats a key is an error. Callers whose source has one row
    per key by construction turn that check off.
    """
    if check_unique:
        require_unique_keys(source, RATING_KEY)
    return upsert(target.select("userId", "movieId", "rating"),
                  source.select("userId", "movieId", "rating"), RATING_KEY, large)


def upsert_movies(target: DataFrame, source: DataFrame) -> DataFrame:
    """Movie table after upserting whole rows on movieId."""
    return upsert(target, source.select(*target.columns), MOVIE_KEY)


def last_per_key(sources: DataFrame, keys: list[str], order: str, values: list[str]
                 ) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Upserting batches one after another equals upserting, once, each key's
    row from the last batch holding it; this computes that combined source.
    """
    return (sources.groupBy(*keys)
            .agg(*[F.max_by(v, order).alias(v) for v in values]))
