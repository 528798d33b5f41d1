"""Stored history plus staged batches, upserts and table maintenance."""

import pytest

from marquee.plans import history
from marquee.sources.store import SchemaMismatch, TableStore

JOBS = ["join_totals_outer", "accumulate_totals", "score_incremental", "join_merge_match",
        "upsert_ratings", "upsert_movies", "create_tables_if_absent", "restore_table"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_history_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(history, name)(spark, d), getattr(history, name.upper() + "_SQL"), d)


def test_upsert_is_idempotent_for_unique_keys(spark, mid_dir):
    from marquee.operators.upserts import upsert_ratings
    from marquee.sources import tables
    target = tables.rating_state(spark, mid_dir).dropDuplicates(["userId", "movieId"])
    source = (tables.staged_ratings(spark, mid_dir).where("batch = 2")
              .dropna(subset=["userId", "movieId", "rating"])
              .dropDuplicates(["userId", "movieId"]).select("userId", "movieId", "rating"))
    once = upsert_ratings(target, source)
    twice = upsert_ratings(once, source)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_rejects_repeated_source_keys(spark):
    from marquee.operators.upserts import DuplicateSourceKeys, upsert_ratings
    target = spark.createDataFrame([(1, 1, 3.0)], "userId long, movieId long, rating double")
    source = spark.createDataFrame([(1, 1, 4.0), (1, 1, 5.0)],
                                   "userId long, movieId long, rating double")
    with pytest.raises(DuplicateSourceKeys):
        upsert_ratings(target, source, check_unique=True)


def test_upsert_replaces_every_repeated_target_row_and_keeps_null_keys(spark):
    from marquee.operators.upserts import upsert
    target = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 1.0), (None, "n", 2.0), (2, "b", 3.0)],
        "movieId long, title string, score double")
    source = spark.createDataFrame([(1, None, 9.0), (3, "c", 4.0)],
                                   "movieId long, title string, score double")
    rows = sorted(upsert(target, source, ["movieId"]).collect(),
                  key=lambda r: (r.movieId is None, r.movieId or 0))
    assert [tuple(r) for r in rows] == [(1, None, 9.0), (1, None, 9.0), (2, "b", 3.0),
                                        (3, "c", 4.0), (None, "n", 2.0)]


def test_create_if_absent_fails_on_mode_mismatch(spark, mid_dir, tmp_path):
    from marquee.sources import tables
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(tables.table_path(mid_dir, "movie_state"), batch=0)
    before = store.latest()
    with pytest.raises(SchemaMismatch):
        store.create_if_absent("batch")
    assert store.latest() == before


def test_create_if_absent_creates_empty_typed_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_if_absent("batch")
    assert store.read("movies").count() == 0
    assert "vote_sum" not in store.read("movies").columns
    assert store.read("ratings").columns == ["userId", "movieId", "rating"]
