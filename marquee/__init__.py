"""marquee: a Spark-native ratings analytics engine.

It cleans raw rating and catalogue text, keeps per-movie vote totals as
new batches arrive, scores every movie by a Bayesian weighted rating,
upserts the movie and ratings tables, and reports rankings, data-quality
findings and rating trends. Every job is a DataFrame plan that Spark
partitions and shuffles; nothing passes whole through the driver.
"""

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT

__all__ = ["DEFAULT_PRIOR_WEIGHT"]
