"""Column expressions of the Bayesian weighted rating.

    weighted_rating = (v * R + m * C) / (v + m)

v is a movie's vote count, R its mean rating, C the prior (the unweighted
mean of per-movie means) and m the smoothing weight. A movie with few
votes is pulled toward C; one with many keeps close to its own mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The smoothing weight m used unless a job is given another.
DEFAULT_PRIOR_WEIGHT = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_add(a: Column | str, b: Column | str) -> Column:
    """a + b with a null on either side counting as zero."""
    return F.coalesce(_col(a), F.lit(0)) + F.coalesce(_col(b), F.lit(0))


def average_from_totals(vote_sum: Column | str, vote_count: Column | str) -> Column:
    """sum / count; null when the count is zero or null."""
    count = _col(vote_count)
    return F.when(count > 0, F.try_divide(_col(vote_sum), count.cast("double")))


def weighted_rating_from_totals(vote_sum: Column | str, vote_count: Column | str,
                                prior: Column | str, m: float = DEFAULT_PRIOR_WEIGHT
                                ) -> Column:
    """(vote_sum + m * C) / (vote_count + m); null for movies without votes."""
    count = _col(vote_count)
    score = F.try_divide(_col(vote_sum) + F.lit(float(m)) * _col(prior),
                         count.cast("double") + F.lit(float(m)))
    return F.when(count > 0, score)


def weighted_rating_from_mean(vote_count: Column | str, vote_average: Column | str,
                              prior: Column | str, m: float = DEFAULT_PRIOR_WEIGHT
                              ) -> Column:
    """(count * avg + m * C) / (count + m); null when the mean is null."""
    count = _col(vote_count).cast("double")
    score = F.try_divide(count * _col(vote_average) + F.lit(float(m)) * _col(prior),
                         count + F.lit(float(m)))
    return F.when(_col(vote_average).isNotNull(), score)


def weighted_rating_float32_udf(m: float = DEFAULT_PRIOR_WEIGHT):
    """The weighted rating as an Arrow-batched pandas UDF returning FLOAT.

    This is the opt-in user-defined-function path: it returns the 32-bit
    float nearest to the double-precision score. The built-in expressions
    above stay the default because they keep the plan inside generated code.
    """
    weight = float(m)

    @F.pandas_udf("float")
    def weighted_rating(vote_count: pd.Series, vote_average: pd.Series,
                        prior: pd.Series) -> pd.Series:
        count = vote_count.astype("float64")
        score = (count * vote_average + weight * prior) / (count + weight)
        return score.astype(np.float32)

    return weighted_rating
