"""Per-batch statistics and data-quality reports against their reference SQL."""

import pytest

from marquee.plans import batch_stats, quality

BATCH_JOBS = ["vote_totals", "vote_averages", "prior_from_averages", "score_batch",
              "weighted_rating_udf", "rating_histogram", "join_catalogue_left",
              "orphan_ratings", "late_ratings", "rater_activity", "ratings_over_time",
              "genre_trends", "catalogue_coverage", "ratings_by_movie_age"]
QUALITY_JOBS = ["validate_staged_ratings", "duplicate_rating_keys", "unrated_movies",
                "stale_catalogue_movies", "catalogue_changes"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(batch_stats, name)(spark, d),
                getattr(batch_stats, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_quality_job_matches_sql(spark, matches_sql, request, which, name):
    d = request.getfixturevalue(which)
    matches_sql(getattr(quality, name)(spark, d),
                getattr(quality, name.upper() + "_SQL"), d)


def test_udf_score_equals_builtin_to_float_precision(spark, mid_dir):
    builtin = batch_stats.score_batch(spark, mid_dir).toPandas()
    udf = batch_stats.weighted_rating_udf(spark, mid_dir).toPandas()
    merged = builtin.merge(udf, on=["batch", "movieId"], suffixes=("", "_f"))
    assert len(merged) == len(builtin) == len(udf)
    gap = (merged["weighted_rating"] - merged["weighted_rating_f"].astype("float64")).abs()
    assert (gap <= merged["weighted_rating"].abs() * 2 ** -23).all()


def test_score_lies_between_mean_and_prior(spark, mid_dir):
    scored = batch_stats.score_batch(spark, mid_dir).toPandas()
    priors = batch_stats.prior_from_averages(spark, mid_dir).toPandas()
    merged = scored.merge(priors, on="batch")
    lo = merged[["vote_average", "prior"]].min(axis=1) - 1e-9
    hi = merged[["vote_average", "prior"]].max(axis=1) + 1e-9
    assert merged["weighted_rating"].between(lo, hi).all()


def test_validation_counts_cover_every_row(spark, mid_dir):
    from marquee.sources import tables
    counts = quality.validate_staged_ratings(spark, mid_dir).toPandas()
    staged = tables.staged_ratings(spark, mid_dir)
    assert counts["rows"].sum() == staged.count()
    assert set(counts["reason"]) == {"null_user", "null_movie", "null_rating",
                                     "nan_rating", "superseded", "kept"}


def test_validation_quarantines_rows_with_their_reason(spark, tmp_path):
    # Made-up staged rows, one for each reason.
    rows = [(1, 1, None, 1, 3.0), (2, 1, 1, None, 3.0), (3, 1, 1, 1, None), (4, 1, 1, 1, float("nan")),
            (5, 1, 1, 1, 2.0), (6, 1, 1, 1, 4.0), (7, 2, 1, 1, 9.0)]
    spark.createDataFrame([(*r, None) for r in rows], "seq long, batch int, userId long, movieId long, "
                          "rating double, ts timestamp").write.parquet(f"{tmp_path}/staged_ratings.parquet")
    counts = quality.validate_staged_ratings(spark, str(tmp_path), f"{tmp_path}/quarantine").collect()
    reasons = ["null_user", "null_movie", "null_rating", "nan_rating", "superseded"]
    assert {(r.batch, r.reason): r.rows for r in counts} == (
        {(1, r): 1 for r in [*reasons, "kept"]} | {(2, r): 0 for r in reasons} | {(2, "kept"): 1})
    held = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("seq").collect()
    assert [(r.seq, r.reason) for r in held] == list(zip(range(1, 6), reasons))
