"""Reports over the stored movie table against their reference SQL."""

import pytest

from marquee.plans import stored


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_movies(spark, matches_sql, request, which):
    d = request.getfixturevalue(which)
    out = matches_sql(stored.top_movies(spark, d), stored.TOP_MOVIES_SQL, d,
                      sort_by=["rank"])
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    scores = out["weighted_rating"].dropna().tolist()
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sort_by_score(spark, matches_sql, request, which):
    d = request.getfixturevalue(which)
    out = matches_sql(stored.sort_by_score(spark, d), stored.SORT_BY_SCORE_SQL, d,
                      sort_by=["rank"])
    assert out["rank"].tolist() == list(range(1, len(out) + 1))


@pytest.mark.parametrize("name", ["most_popular", "highest_rated", "prior_from_totals",
                                  "rescore_stored_movies", "scores_by_prior_weight",
                                  "top_movies_by_genre", "vote_drift"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    job = getattr(stored, name)
    sql = getattr(stored, name.upper() + "_SQL")
    matches_sql(job(spark, d), sql, d)


def test_scores_move_toward_prior_with_weight(spark, mid_dir):
    prior = stored.prior_from_totals(spark, mid_dir).first()["prior"]
    rows = stored.scores_by_prior_weight(spark, mid_dir).toPandas()
    wide = rows.pivot(index="movieId", columns="m", values="weighted_rating")
    gaps = (wide - prior).abs()
    assert (gaps[1000] <= gaps[100] + 1e-12).all()
    assert (gaps[100] <= gaps[10] + 1e-12).all()
