"""Summaries in bounded memory and the baseline-bias model."""

import numpy as np
import pandas as pd
import pytest

from marquee.plans import models, sketches
from marquee.sources import tables


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["approx_distinct_raters", "approx_most_popular"])
def test_sketch_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(sketches, name)(spark, d), getattr(sketches, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_median_rank_within_tolerance(spark, run_sql, request, which):
    d = request.getfixturevalue(which)
    got = sketches.approx_median_rating(spark, d).toPandas().set_index("movieId")
    exact = run_sql(sketches.EXACT_MEDIAN_BOUNDS_SQL, d).set_index("movieId")
    assert set(got.index) == set(exact.index)
    for movie, row in exact.iterrows():
        values = np.asarray(row["ratings"], dtype=float)
        n = len(values)
        assert got.loc[movie, "n_ratings"] == n
        m = got.loc[movie, "median_rating"]
        ranks = np.nonzero(values == m)[0] + 1
        assert len(ranks) > 0, movie
        slack = max(1.0, 0.01 * n)
        assert np.min(np.abs(ranks - n / 2)) <= slack, movie


def _exact_biases(ratings: pd.DataFrame, reg: float):
    obs = ratings[~ratings.rating.isna()]
    mu = obs.rating.mean()
    users = sorted(obs.userId.unique())
    movies = sorted(obs.movieId.unique())
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    size = len(users) + len(movies)
    a = np.eye(size) * reg
    b = np.zeros(size)
    for u, m, r in zip(obs.userId, obs.movieId, obs.rating):
        i, j = ui[u], mi[m]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    return ({u: x[ui[u]] for u in users}, {m: x[mi[m]] for m in movies}, mu)


def test_baseline_biases_reach_the_minimiser(spark, small_dir):
    ratings = pd.read_parquet(f"{small_dir}/rating_state.parquet")
    users, movies, mu = _exact_biases(ratings, models.BIAS_REGULARISATION)
    got = models.rating_baseline_biases(spark, small_dir).toPandas()
    assert np.allclose(got["mu"], mu)
    for row in got.itertuples():
        expected = users[row.id] if row.kind == "user" else movies[row.id]
        assert abs(row.bias - expected) <= 1e-4, (row.kind, row.id)
    assert len(got) == len(users) + len(movies)


def test_biases_skip_nan_ratings(spark):
    # A made-up ratings table with a NaN rating that must be ignored.
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (1, 2, float("nan")), (2, 1, 2.0), (2, 2, 3.0)],
        "userId long, movieId long, rating double")
    users, movies, mu = models.fit_baseline_biases(ratings)
    assert mu == pytest.approx(3.0)
    assert users.count() == 2 and movies.count() == 2


def test_prediction_errors_equal_an_exact_solve(spark, small_dir):
    users, movies, mu = _exact_biases(pd.read_parquet(f"{small_dir}/rating_state.parquet"),
                                      models.BIAS_REGULARISATION)
    staged = pd.read_parquet(f"{small_dir}/staged_ratings.parquet").dropna(
        subset=["userId", "movieId", "rating"]).sort_values("seq")
    staged = staged.drop_duplicates(["batch", "userId", "movieId"], keep="last")
    off = staged.rating - mu
    error = off - staged.userId.map(users).fillna(0) - staged.movieId.map(movies).fillna(0)
    known = staged.userId.isin(users) & staged.movieId.isin(movies)
    got = {r.batch: r for r in models.bias_prediction_error(spark, small_dir).collect()}
    assert set(got) == set(staged.batch)
    for batch, r in got.items():
        own = staged.batch == batch
        assert (r.n, r.n_known) == (own.sum(), known[own].sum())
        assert r.rmse == pytest.approx((error[own] ** 2).mean() ** 0.5, abs=1e-4)
        assert r.mae == pytest.approx(error[own].abs().mean(), abs=1e-4)
        assert r.base_rmse == pytest.approx((off[own] ** 2).mean() ** 0.5)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_prior_weight_errors_match_sql(spark, matches_sql, request, which):
    d = request.getfixturevalue(which)
    matches_sql(models.prior_weight_error(spark, d), models.PRIOR_WEIGHT_ERROR_SQL, d)
