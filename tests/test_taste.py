"""Users' taste by genre."""

import pytest

from marquee.plans import taste


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_taste_matches_sql(spark, matches_sql, request, which):
    folder = request.getfixturevalue(which)
    matches_sql(taste.user_genre_taste(spark, folder), taste.USER_GENRE_TASTE_SQL, folder)


def test_repeats_and_movies_without_genres(spark):
    # A made-up user who rates movie 1 twice, and movies without genres or a row.
    ratings = spark.createDataFrame([(1, 1, 2.0), (1, 1, 4.0), (1, 2, 5.0), (1, 3, 1.0), (1, 9, 1.0),
                                     (1, 1, float("nan")), (2, 2, float("nan"))],
                                    "userId long, movieId long, rating double")
    movies = spark.createDataFrame([(1, "War| Drama|War"), (2, "War"), (3, "(none)")],
                                   "movieId long, genre string")
    found = {tuple(r) for r in taste.genre_taste(ratings, movies).collect()}
    assert found == {(1, "War", 2, 4.0, 2.5), (1, "Drama", 1, 3.0, 2.5)}


def test_ratings_are_summed_before_they_are_shuffled(spark, small_dir):
    plan = taste.user_genre_taste(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    generated = plan.index("Generate explode(concat(")
    # Read from the top: the last exchange above the genres carries partial sums.
    above = plan[:generated]
    assert above.rindex("partial_avg") > above.rindex("Exchange hashpartitioning")
