"""Loads that stop at any write and are run again, and the tables after each batch."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import load_history, refresh
from marquee.sources import tables
from marquee.sources.store import MOVIES, RATINGS, TableStore
from marquee.streaming import jobs


class StoppingStore(TableStore):
    """A store that stops at one of its commits, before or after it is recorded."""

    def __init__(self, spark, root, stop_at, recorded):
        super().__init__(spark, root)
        self.left, self.recorded = stop_at, recorded

    def commit(self, *args, **kwargs):
        self.left -= 1
        if self.left == 0 and not self.recorded:
            raise RuntimeError("stopped")
        commit = super().commit(*args, **kwargs)
        if self.left == 0:
            raise RuntimeError("stopped")
        return commit


def inputs(spark, folder, most=2):
    """The staged rows of the first batches."""
    return [t.where(F.col("batch") <= most) for t in (tables.staged_ratings(spark, folder),
                                                     tables.catalogue_rows(spark, folder))]


def rows_of(table):
    """All rows, sorted; sums may differ in their last digits with the order of adding up."""
    return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in table.collect())


def contents(store):
    return [rows_of(store.read(t)) for t in (MOVIES, RATINGS)]


@pytest.mark.parametrize("mode, ratings, commits", [("additive", "once", 3), ("additive", "each", 2),
                                                    ("recompute", "once", 4)])
def test_a_load_stopped_at_any_commit_resumes(spark, odd_dir, tmp_path, mode, ratings, commits):
    def start(name):
        store = TableStore(spark, str(tmp_path / name))
        refresh.adopt_tables(store, odd_dir)
        return store

    unbroken = start("unbroken")
    refresh.load_batches(unbroken, *inputs(spark, odd_dir), mode, ratings=ratings)
    expected = contents(unbroken)
    for stop_at in range(1, commits + 1):
        for recorded in (False, True):
            root = start(f"{stop_at}-{recorded}").root
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.load_batches(StoppingStore(spark, root, stop_at, recorded),
                                     *inputs(spark, odd_dir), mode, ratings=ratings)
            resumed = TableStore(spark, root)
            refresh.load_batches(resumed, *inputs(spark, odd_dir), mode, ratings=ratings)
            assert contents(resumed) == expected, (stop_at, recorded)


def test_a_stream_stopped_in_its_first_batch_resumes(spark, odd_dir, tmp_path):
    staged, catalogue = inputs(spark, odd_dir)
    landing = str(tmp_path / "landing")
    staged.where("batch = 1").write.parquet(landing)
    unbroken = refresh.start_store(spark, odd_dir, "unbroken")
    refresh.load_batches(unbroken, staged, catalogue, batches=[1])
    for stop_at in (1, 2):
        root = refresh.start_store(spark, odd_dir, "stopped").root
        work = str(tmp_path / f"work-{stop_at}")
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_refresh(spark, landing, catalogue, StoppingStore(spark, root, stop_at, False), work)
        jobs.stream_refresh(spark, landing, catalogue, TableStore(spark, root), work)
        assert contents(TableStore(spark, root)) == contents(unbroken)


def test_raw_text_load_resumes_at_the_first_batch_not_applied(spark, small_dir, tmp_path, monkeypatch):
    root, applied = str(tmp_path / "store"), []
    expected = rows_of(refresh.run_refresh(spark, small_dir))
    step = refresh.steps.additive_step

    def third_fails(*args):
        applied.append(1)
        if len(applied) == 3:
            raise RuntimeError("stopped")
        return step(*args)

    monkeypatch.setattr(refresh.steps, "additive_step", third_fails)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.run_refresh(spark, small_dir, store_root=root)
    assert TableStore(spark, root).last_batch() == 2
    resumed = refresh.run_refresh(spark, small_dir, store_root=root)
    assert len(applied) == 3 + 4                    # batches 3 to 6 alone
    assert rows_of(resumed) == expected
    assert rows_of(refresh.run_refresh(spark, small_dir, store_root=root)) == expected


def test_replaying_a_recompute_batch_changes_nothing(spark, odd_dir):
    store = refresh.start_store(spark, odd_dir, "replay")
    refresh.load_batches(store, *inputs(spark, odd_dir, 1), "recompute")
    before = contents(store)
    store.commit(batch=0, note="replay")
    refresh.load_batches(store, *inputs(spark, odd_dir, 1), "recompute")
    assert contents(store) == before


def test_cached_load_writes_the_same_tables_and_frees_its_memory(spark, odd_dir):
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    stores = [refresh.refreshed(spark, odd_dir, "additive", cached=c)[0] for c in (False, True)]
    assert contents(stores[0]) == contents(stores[1])
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


@pytest.mark.parametrize("name", ["rerun_partial_restart", "ranking_movers"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_history_matches_sql(spark, matches_sql, request, which, name):
    folder = request.getfixturevalue(which)
    matches_sql(getattr(load_history, name)(spark, folder),
                getattr(load_history, name.upper() + "_SQL"), folder)


def test_new_ranks_are_the_next_old_ranks(spark, small_dir):
    rows = load_history.ranking_movers(spark, small_dir).collect()
    for batch in range(1, 6):
        new = {r.movieId: r.new_rank for r in rows if r.batch == batch and r.new_rank}
        assert new == {r.movieId: r.old_rank for r in rows if r.batch == batch + 1 and r.old_rank}
        assert sorted(new.values()) == list(range(1, len(new) + 1))
