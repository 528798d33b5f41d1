"""Refresh modes: a hand-computed two-batch scenario, a brute-force check of the
additive load on real tables, restarts, and cached equals uncached."""

import math

import pandas as pd
import pytest

from marquee import schemas
from marquee.plans import refresh
from marquee.sources import tables
from marquee.sources.store import TableStore

STAGED_DDL = "seq long, batch int, userId long, movieId long, rating double, ts timestamp"
CATALOGUE_DDL = "row_id long, batch int, movieId long, title string, genre string"

# A made-up two-batch load: movie 1 is re-rated, 3 never rated, 4 leaves the
# catalogue, 5 gets no new votes and 9 is catalogued late.
BATCH_RATINGS = {1: [(1, 1, 5.0), (2, 1, 4.0), (3, 1, 3.0), (1, 2, 2.0), (2, 4, 5.0),
                     (1, 5, 3.0), (3, 9, 1.0)],
                 2: [(1, 1, 1.0), (4, 2, 4.0), (4, 4, 3.0), (4, 9, 5.0)]}
BATCH_MOVIES = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 5, 9]}


def _scenario_dir(spark, root, batches):
    staged, catalogue, seq = [], [], 0
    for b in batches:
        for user, movie, rating in BATCH_RATINGS[b]:
            staged.append((seq, b, user, movie, rating, None))
            seq += 1
        for movie in BATCH_MOVIES[b]:
            catalogue.append((len(catalogue), b, movie, f"Movie {movie}", "Drama"))
    d = str(root)
    spark.createDataFrame(staged, STAGED_DDL).write.parquet(f"{d}/staged_ratings.parquet")
    spark.createDataFrame(catalogue, CATALOGUE_DDL).write.parquet(
        f"{d}/catalogue_rows.parquet")
    spark.createDataFrame([], schemas.MOVIES).write.parquet(f"{d}/movie_state.parquet")
    spark.createDataFrame([], schemas.RATINGS).write.parquet(f"{d}/rating_state.parquet")
    return d


def _table(df):
    return {r.movieId: (r.vote_count, r.vote_average, r.weighted_rating) for r in df.collect()}


def _check(got, expected):
    assert set(got) == set(expected)
    for movie, (count, mean, score) in expected.items():
        g_count, g_mean, g_score = got[movie]
        assert g_count == count, movie
        for a, b in ((g_mean, mean), (g_score, score)):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-6), movie


AFTER_BATCH_1 = {1: (3, 4.0, 3.002991), 2: (1, 2.0, 2.999001), 3: (None, None, None),
                 4: (1, 5.0, 3.001998), 5: (1, 3.0, 3.0)}


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    return _scenario_dir(spark, tmp_path_factory.mktemp("scenario"), [1, 2])


@pytest.fixture(scope="module")
def scenario_first(spark, tmp_path_factory):
    return _scenario_dir(spark, tmp_path_factory.mktemp("scenario1"), [1])


def test_first_batch(spark, scenario_first):
    _check(_table(refresh.refresh_additive(spark, scenario_first)), AFTER_BATCH_1)
    _check(_table(refresh.refresh_recompute(spark, scenario_first)), AFTER_BATCH_1)


def test_two_batches_additive(spark, scenario):
    _check(_table(refresh.refresh_additive(spark, scenario)),
           {1: (4, 3.25, 3.648406), 2: (2, 3.0, 3.648703), 3: (0, None, None),
            4: (1, 5.0, 3.001998), 5: (1, 3.0, 3.649351), 9: (1, 5.0, 3.651349)})


def test_two_batches_batch_mode(spark, scenario):
    _check(_table(refresh.refresh_batch_mode(spark, scenario)),
           {1: (1, 1.0, 3.247752), 2: (1, 4.0, 3.250749), 3: (None, None, None),
            4: (1, 5.0, 3.001998), 5: (None, None, None), 9: (1, 5.0, 3.251748)})


def test_two_batches_recompute(spark, scenario):
    _check(_table(refresh.refresh_recompute(spark, scenario)),
           {1: (3, 2.666667, 3.131938), 2: (2, 3.0, 3.133067), 3: (None, None, None),
            4: (2, 4.0, 3.135063), 5: (1, 3.0, 3.1332), 9: (2, 3.0, 3.133067)})


def test_replaying_batch_one_doubles_additive_counts(spark, tmp_path):
    d = _scenario_dir(spark, tmp_path / "t", [1])
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(f"{d}/movie_state.parquet", f"{d}/rating_state.parquet", batch=0)
    staged = tables.staged_ratings(spark, d)
    catalogue = tables.catalogue_rows(spark, d)
    refresh.load_batches(store, staged, catalogue)
    store.commit(batch=0, note="replay")
    _check(_table(refresh.load_batches(store, staged, catalogue)),
           {1: (6, 4.0, 3.005964), 2: (2, 2.0, 2.998004), 3: (0, None, None),
            4: (2, 5.0, 3.003992), 5: (2, 3.0, 3.0)})


def _brute_force_additive(d, m=1000):
    """The additive load computed row by row in pandas, straight from its rules."""
    staged = pd.read_parquet(f"{d}/staged_ratings.parquet")
    cat = pd.read_parquet(f"{d}/catalogue_rows.parquet")
    ms = pd.read_parquet(f"{d}/movie_state.parquet")
    ms = ms[ms.movieId.notna()].copy()
    ms["_nc"] = ms.vote_count.isna()
    ms = ms.sort_values(["movieId", "_nc", "vote_count", "title"],
                        ascending=[True, True, False, True], na_position="last")
    s = {int(r.movieId): dict(title=r.title, genre=r.genre, vote_average=r.vote_average,
                              vote_count=r.vote_count, vote_sum=r.vote_sum,
                              weighted_rating=r.weighted_rating)
         for r in ms.drop_duplicates("movieId").itertuples()}
    valid = staged[staged.userId.notna() & staged.movieId.notna() & staged.rating.notna()
                   & ~staged.rating.isna()]
    for b in sorted(set(staged.batch) | set(cat.batch)):
        r = (valid[valid.batch == b].sort_values("seq")
             .drop_duplicates(["userId", "movieId"], keep="last"))
        k = (cat[(cat.batch == b) & cat.movieId.notna()].sort_values("row_id")
             .drop_duplicates("movieId", keep="last"))
        t = r.groupby("movieId").rating.agg(["sum", "count"])
        totals = {}
        for mid in set(s) | set(int(x) for x in t.index):
            old = s.get(mid, {})
            osum = old.get("vote_sum")
            ocount = old.get("vote_count")
            nsum = t["sum"].get(mid, 0.0)
            ncount = t["count"].get(mid, 0)
            vs = (0.0 if osum is None or pd.isna(osum) else osum) + nsum
            vc = int((0 if ocount is None or pd.isna(ocount) else ocount) + ncount)
            totals[mid] = (vs, vc, vs / vc if vc > 0 else None)
        means = [a for _, _, a in totals.values() if a is not None]
        c = sum(means) / len(means) if means else None
        for row in k.itertuples():
            mid = int(row.movieId)
            if mid in totals:
                vs, vc, va = totals[mid]
                wr = (vs + m * c) / (vc + m) if va is not None else None
                s[mid] = dict(title=row.title, genre=row.genre, vote_average=va,
                              vote_count=vc, vote_sum=vs, weighted_rating=wr)
            else:
                s[mid] = dict(title=row.title, genre=row.genre, vote_average=None,
                              vote_count=None, vote_sum=None, weighted_rating=None)
    return s


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_additive_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    expected = _brute_force_additive(d)
    got = {r.movieId: r.asDict() for r in refresh.refresh_additive(spark, d).collect()}
    assert set(got) == set(expected)
    for mid, row in expected.items():
        for col in ("title", "genre", "vote_count"):
            e = row[col]
            e = None if e is None or (not isinstance(e, str) and pd.isna(e)) else e
            assert got[mid][col] == e, (mid, col)
        for col in ("vote_average", "vote_sum", "weighted_rating"):
            a, e = got[mid][col], row[col]
            e = None if e is None or pd.isna(e) else e
            assert (a is None and e is None) or math.isclose(a, e, abs_tol=1e-6), (mid, col)


class _FailingStore(TableStore):
    """A store whose write of one batch fails, as if its executors were lost."""

    def __init__(self, spark, root, fail_at):
        super().__init__(spark, root)
        self.fail_at = fail_at

    def commit(self, movies=None, ratings=None, batch=None, note=None):
        if batch == self.fail_at:
            raise RuntimeError("write failed")
        return super().commit(movies, ratings, batch, note)


def test_failed_batch_leaves_tables_and_restart_resumes(spark, small_dir, tmp_path):
    staged = tables.staged_ratings(spark, small_dir)
    catalogue = tables.catalogue_rows(spark, small_dir)
    full = refresh.refresh_additive(spark, small_dir)

    root = str(tmp_path / "store")
    store = _FailingStore(spark, root, fail_at=4)
    store.commit(tables.table_path(small_dir, "movie_state"),
                 tables.table_path(small_dir, "rating_state"), batch=0, note="adopt")
    with pytest.raises(RuntimeError):
        refresh.load_batches(store, staged, catalogue)
    reopened = TableStore(spark, root)
    assert reopened.last_batch() == 3
    assert reopened.read("movies").count() > 0
    resumed = refresh.load_batches(reopened, staged, catalogue)
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0


def test_cached_equals_uncached(spark, small_dir):
    plain = refresh.refresh_additive(spark, small_dir)
    cached = refresh.refresh_cached(spark, small_dir)
    assert plain.schema == cached.schema
    assert plain.exceptAll(cached).count() == 0 and cached.exceptAll(plain).count() == 0


def test_rerun_from_saved_is_repeatable(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = refresh.reload_from_saved(store, small_dir).collect()
    first_ratings = store.read("ratings").collect()
    second = refresh.reload_from_saved(store, small_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert sorted(map(tuple, first_ratings)) == sorted(map(tuple, store.read("ratings").collect()))


def test_first_load_top_movies_matches_sql(spark, matches_sql, mid_dir):
    matches_sql(refresh.first_load_top_movies(spark, mid_dir),
                refresh.FIRST_LOAD_TOP_MOVIES_SQL, mid_dir, sort_by=["rank"])


def test_batch_mode_through_the_udf_equals_builtin(spark, small_dir, tmp_path):
    staged = tables.staged_ratings(spark, small_dir)
    catalogue = tables.catalogue_rows(spark, small_dir)
    results = []
    for use_udf in (False, True):
        store = TableStore(spark, str(tmp_path / f"store-{use_udf}"))
        store.commit(ratings=tables.table_path(small_dir, "rating_state"), batch=0,
                     note="adopt")
        results.append({r.movieId: r for r in refresh.load_batches(
            store, staged, catalogue, "batch", use_udf=use_udf).collect()})
    builtin, udf = results
    assert set(builtin) == set(udf)
    for movie, row in builtin.items():
        assert row.vote_count == udf[movie].vote_count
        a, b = row.weighted_rating, udf[movie].weighted_rating
        assert (a is None and b is None) or abs(a - b) <= abs(a) * 2 ** -23
