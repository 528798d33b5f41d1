"""Properties over small generated loads."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from marquee.plans import expand, refresh
from marquee.sources.store import TableStore

STAGED_DDL = "seq long, batch int, userId long, movieId long, rating double, ts timestamp"
CATALOGUE_DDL = "row_id long, batch int, movieId long, title string, genre string"

ratings_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 5),
              st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0])),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))

SLOW = settings(max_examples=4, deadline=None,
                phases=[Phase.explicit, Phase.reuse, Phase.generate],
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _load(spark, root, batches, movies):
    staged = [(i, b, u, m, r, None) for i, (b, u, m, r) in enumerate(batches)]
    catalogue = [(i, b, m, f"Movie {m}", "Drama")
                 for i, (b, m) in enumerate((b, m) for b in sorted({b for b, *_ in batches})
                                            for m in movies)]
    store = TableStore(spark, root)
    return {r.movieId: r for r in refresh.load_batches(
        store, spark.createDataFrame(staged, STAGED_DDL),
        spark.createDataFrame(catalogue, CATALOGUE_DDL)).collect()}


@SLOW
@given(ratings=ratings_strategy, split=st.integers(1, 24))
def test_batches_one_by_one_equal_one_combined_batch(spark, tmp_path_factory, ratings, split):
    movies = range(1, 6)
    stepwise = [(1 if i < split else 2, u, m, r) for i, (u, m, r) in enumerate(ratings)]
    combined = [(1, u, m, r) for u, m, r in ratings]
    a = _load(spark, str(tmp_path_factory.mktemp("a")), stepwise, movies)
    b = _load(spark, str(tmp_path_factory.mktemp("b")), combined, movies)
    assert set(a) == set(b)
    rated = {m for _, m, _ in ratings}
    for movie in a:
        if movie not in rated:
            # A movie nobody rated gets null totals on its first load and
            # zero totals once its stored row is loaded again.
            assert b[movie].vote_count is None and a[movie].vote_count in (None, 0)
            assert a[movie].weighted_rating is None and b[movie].weighted_rating is None
            continue
        assert a[movie].vote_count == b[movie].vote_count
        for col in ("vote_sum", "vote_average", "weighted_rating"):
            x, y = getattr(a[movie], col), getattr(b[movie], col)
            assert (x is None and y is None) or math.isclose(x, y, abs_tol=1e-9)


@SLOW
@given(ratings=ratings_strategy)
def test_expansion_quadruples_counts_and_keeps_means(spark, ratings):
    rows = [(i, 1, u, m, r, None) for i, (u, m, r) in enumerate(ratings)]
    staged = spark.createDataFrame(rows, STAGED_DDL)
    expanded = expand.expand_rows(staged)
    before = {r.movieId: (r.n, r.mean) for r in staged.groupBy("movieId")
              .agg({"rating": "avg", "*": "count"})
              .withColumnsRenamed({"count(1)": "n", "avg(rating)": "mean"}).collect()}
    after = {r.movieId: (r.n, r.mean) for r in expanded.groupBy("movieId")
             .agg({"rating": "avg", "*": "count"})
             .withColumnsRenamed({"count(1)": "n", "avg(rating)": "mean"}).collect()}
    assert set(before) == set(after)
    for movie, (n, mean) in before.items():
        assert after[movie][0] == 4 * n and math.isclose(after[movie][1], mean)
    ids = [r.userId for r in expanded.where("copy > 0").select("userId").distinct().collect()]
    assert min(ids) > 283228
