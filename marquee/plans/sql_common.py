"""Shared SQL fragments of the reference queries, as common table expressions.

They state the three standard inputs in plain SQL so that each job's
reference SQL can start from them.
"""

# r: each batch's valid ratings (user, movie and a non-NaN rating set),
# one row per (batch, userId, movieId) -- the greatest seq.
VALID_BATCH_RATINGS_CTE = """
r AS (
  SELECT batch, userId, movieId, rating, ts, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY batch, userId, movieId
                                     ORDER BY seq DESC) AS pick
        FROM staged_ratings
        WHERE userId IS NOT NULL AND movieId IS NOT NULL
          AND rating IS NOT NULL AND NOT isnan(rating))
  WHERE pick = 1)"""

# k: each batch's catalogue, one row per (batch, movieId) -- the greatest row_id.
BATCH_CATALOGUE_CTE = """
k AS (
  SELECT batch, movieId, title, genre
  FROM (SELECT *, row_number() OVER (PARTITION BY batch, movieId
                                     ORDER BY row_id DESC) AS pick
        FROM catalogue_rows WHERE movieId IS NOT NULL)
  WHERE pick = 1)"""

# s: the stored movie table, one row per movieId.
STORED_MOVIES_CTE = """
s AS (
  SELECT movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
  FROM (SELECT *, row_number() OVER (
          PARTITION BY movieId
          ORDER BY vote_count DESC NULLS LAST, title ASC NULLS LAST,
                   genre ASC NULLS LAST, vote_average ASC NULLS LAST,
                   vote_sum ASC NULLS LAST, weighted_rating ASC NULLS LAST) AS pick
        FROM movie_state WHERE movieId IS NOT NULL)
  WHERE pick = 1)"""
