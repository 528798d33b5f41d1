"""Loading staged batches into the movie and ratings tables.

``load_batches`` applies batches in order. For each batch it reads the
current tables, builds both new tables as lazy plans, writes them to new
folders and commits them together, so a failure leaves the previous
tables readable and a rerun resumes at the first uncommitted batch.
Invalid staged rows are quarantined first, in one narrow pass.

Modes: ``additive`` (the default; adds each batch's votes to the stored
totals), ``batch`` (scores each batch alone, without vote_sum) and
``recompute`` (scores from the whole upserted ratings table; replay-safe).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.operators import refresh as steps
from marquee.operators.batches import (batch_catalogue, one_batch, stored_movies,
                                       valid_batch_ratings)
from marquee.operators.ordinals import rank_descending
from marquee.operators.quality import invalid_reason
from marquee.operators.upserts import LARGE_SOURCE, RATING_KEY, last_per_key, upsert_ratings
from marquee.plans.ingest import (PARSED_MOVIE_LINES_CTE, PARSED_RATING_LINES_CTE,
                                  clean_movie_lines, clean_rating_lines)
from marquee.plans.quality import latest_batch_catalogue
from marquee.plans.sql_common import BATCH_CATALOGUE_CTE, VALID_BATCH_RATINGS_CTE
from marquee.plans.stored import TOP_K, top_by_score
from marquee.schemas import MOVIE_COLUMNS
from marquee.session import fresh_work_dir
from marquee.sources import tables
from marquee.sources.files import read_text_lines
from marquee.sources.store import MOVIES, RATINGS, TableStore, write_concurrently

MODES = ("additive", "batch", "recompute")


def batch_numbers(staged: DataFrame, catalogue_rows: DataFrame) -> list[int]:
    """The load batches present, in order (one small distinct aggregate)."""
    ids = staged.select("batch").union(catalogue_rows.select("batch")).distinct()
    return sorted(int(r[0]) for r in ids.collect() if r[0] is not None)


def invalid_staged_rows(staged: DataFrame) -> DataFrame:
    """Staged rows failing a validity check, with their reason."""
    return staged.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def load_batches(store: TableStore, staged: DataFrame, catalogue_rows: DataFrame,
                 mode: str = "additive", m: float = DEFAULT_PRIOR_WEIGHT,
                 cached: bool = False, use_udf: bool = False,
                 quarantine_dir: str | None = None, batches: list[int] | None = None,
                 note: str | None = None, ratings: str = "once",
                 prepared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Apply every staged batch not yet committed, in order; return the movie table.

    ``batches`` limits the load to the given batch numbers (default: every
    batch present); ``note`` is kept with each batch's commit. Rows without a
    batch number are an error. ``cached`` holds the stored table, the catalogue
    and the running totals in memory while a batch's tables are written; it
    changes the time taken, never a result.

    ``ratings`` says when the ratings table takes the batches: all at ``once``
    before the movie table changes, with ``each`` batch, or ``never``, for
    jobs that only need the movie table. Recompute mode scores from the
    ratings table and always upserts each batch.

    Loads of the same rows can share what ``prepare_batches`` gave, as ``prepared``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if ratings not in ("once", "each", "never"):
        raise ValueError(f"unknown ratings option {ratings!r}")
    for df in (staged, catalogue_rows):
        if df.where(F.col("batch").isNull()).take(1):
            raise ValueError("every row to load needs a batch number")
    store.create_if_absent(mode)
    spark = store.spark
    done = store.last_batch()
    todo = [b for b in (batches if batches is not None
                        else batch_numbers(staged, catalogue_rows)) if b > done]
    if not todo:
        return store.read(MOVIES)
    pending = F.col("batch").isin(todo)
    ratings_all, catalogue_all = prepared or prepare_batches(
        store, staged.where(pending), catalogue_rows.where(pending), quarantine_dir)
    # Tables a step wrote hold one row per movie; an adopted or restored
    # table may not, so the first step reduces it.
    unique = store.written_by_load(MOVIES)
    if mode != "recompute" and ratings == "once":
        # These modes never read the ratings table, so it takes all batches at
        # once. It is committed first: a load that stops later repeats an upsert
        # that changes nothing, and no batch's ratings are missing.
        spark.sparkContext.setJobDescription(f"upsert ratings of batches {todo}")
        last = ratings_all.where(pending)
        large = last.count() > LARGE_SOURCE
        if len(todo) > 1:                       # one batch has one row per key already
            last = last_per_key(last, RATING_KEY, "batch", ["rating"])
        store.commit(ratings=upsert_ratings(store.read(RATINGS), last, False, large), note="ratings")
    for b in sorted(todo):
        spark.sparkContext.setJobDescription(f"load batch {b} ({mode})")
        r_b = one_batch(ratings_all, b).select("userId", "movieId", "rating")
        k_b = one_batch(catalogue_all, b).select("movieId", "title", "genre")
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            if cached:
                held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return df

        try:
            movies, upserted = store.read(MOVIES), None
            if mode == "recompute" or ratings == "each":
                upserted = upsert_ratings(store.read(RATINGS), r_b, False, r_b.count() > LARGE_SOURCE)
            if mode == "additive":
                new_movies = steps.additive_step(movies, r_b, k_b, m, unique, hold)
            elif mode == "batch":
                new_movies = steps.batch_mode_step(movies, r_b, k_b, m, use_udf)
            else:
                # Scores come from the ratings as written, so the upsert runs once.
                store.commit(ratings=upserted, note="ratings")
                upserted = None
                new_movies = steps.recompute_scores(
                    steps.recompute_catalogue(movies, k_b, unique), store.read(RATINGS), m)
            store.commit(new_movies, upserted, batch=b, note=note)
        finally:
            for table in held:
                table.unpersist()
        unique = True
    spark.sparkContext.setJobDescription(None)
    return store.read(MOVIES)


PREPARED_RATINGS = "batch INT, userId BIGINT, movieId BIGINT, rating DOUBLE, ts TIMESTAMP, seq BIGINT"
PREPARED_CATALOGUE = "batch INT, movieId BIGINT, title STRING, genre STRING, row_id BIGINT"


def prepare_batches(store: TableStore, staged: DataFrame, catalogue_rows: DataFrame,
                    quarantine_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Deduplicate every pending batch once and write it partitioned by batch.

    Both tables of every step read their batch's partition by pruning, so
    the deduplicating shuffle runs once per load instead of once per table
    and batch, and each step's lineage starts at these files. Invalid rows
    go to ``quarantine_dir`` in a concurrent job.
    """
    root = f"{store.root}/prepared/{uuid.uuid4().hex[:12]}"
    writes = [(valid_batch_ratings(staged), f"{root}/ratings", ("batch",)),
              (batch_catalogue(catalogue_rows), f"{root}/catalogue", ("batch",))]
    if quarantine_dir is not None:
        writes.append((invalid_staged_rows(staged), quarantine_dir, ()))
    write_concurrently(writes)
    spark = store.spark
    return (spark.read.schema(PREPARED_RATINGS).parquet(f"{root}/ratings"),
            spark.read.schema(PREPARED_CATALOGUE).parquet(f"{root}/catalogue"))


def start_store(spark: SparkSession, tables_dir: str, purpose: str,
                with_movies: bool = True) -> TableStore:
    """A new store whose current tables are the stored tables of the folder."""
    store = TableStore(spark, fresh_work_dir(spark, purpose))
    adopt_tables(store, tables_dir, with_movies)
    return store


def adopt_tables(store: TableStore, tables_dir: str, with_movies: bool = True) -> None:
    """Make the folder's stored Parquet tables the store's, where they are, without a copy."""
    store.commit(tables.table_path(tables_dir, tables.MOVIE_STATE) if with_movies else None,
                 tables.table_path(tables_dir, tables.RATING_STATE), batch=0, note="adopt")


def refreshed(spark: SparkSession, tables_dir: str, mode: str, cached: bool = False,
              m: float = DEFAULT_PRIOR_WEIGHT, ratings: str = "once",
              prepared: tuple[DataFrame, DataFrame] | None = None) -> tuple[TableStore, DataFrame]:
    """A new store with all staged batches applied to the stored tables, and its movie table."""
    store = start_store(spark, tables_dir, f"refresh-{mode}", with_movies=mode != "batch")
    movies = load_batches(store, tables.staged_ratings(spark, tables_dir),
                          tables.catalogue_rows(spark, tables_dir), mode, m, cached,
                          quarantine_dir=f"{store.root}/quarantine", ratings=ratings,
                          prepared=prepared)
    return store, movies


def refresh_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the staged batches additively to the stored tables."""
    return refreshed(spark, tables_dir, "additive")[1]


def refresh_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additive refresh with what each batch reads twice held in memory."""
    return refreshed(spark, tables_dir, "additive", cached=True)[1]


def refresh_batch_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the staged batches scoring each alone, without history."""
    return refreshed(spark, tables_dir, "batch")[1]


def refresh_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-safe refresh: scores come from the whole upserted ratings table."""
    return refreshed(spark, tables_dir, "recompute")[1]


def rerun_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore both tables from saved copies, then rerun the cached additive load."""
    store = TableStore(spark, fresh_work_dir(spark, "rerun"))
    return reload_from_saved(store, tables_dir)


def reload_from_saved(store: TableStore, saved_dir: str, m: float = DEFAULT_PRIOR_WEIGHT
                      ) -> DataFrame:
    """Replace the store's tables with copies of the saved ones and reload."""
    spark = store.spark
    store.restore(tables.movie_state(spark, saved_dir), tables.rating_state(spark, saved_dir))
    return load_batches(store, tables.staged_ratings(spark, saved_dir),
                        tables.catalogue_rows(spark, saved_dir), "additive", m, cached=True)


def refresh_and_rank(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Refresh additively, then the k best movies of the refreshed table."""
    return top_by_score(refresh_additive(spark, tables_dir), k)


def first_load_top_movies(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                          m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """All staged batches loaded at once into empty tables, against the latest
    catalogue; the k best movies by weighted rating."""
    r = valid_batch_ratings(tables.staged_ratings(spark, tables_dir))
    totals = steps.movie_totals(r).withColumn(
        "vote_average", F.try_divide(F.col("vote_sum"), F.col("vote_count").cast("double")))
    scored = steps.score_totals(totals, m)
    latest = latest_batch_catalogue(tables.catalogue_rows(spark, tables_dir))
    movies = (latest.select("movieId", "title", "genre").join(scored, "movieId", "left")
              .select(*MOVIE_COLUMNS))
    return top_by_score(movies, k)


FIRST_LOAD_TOP_MOVIES_SQL = f"""
WITH {VALID_BATCH_RATINGS_CTE}, {BATCH_CATALOGUE_CTE.strip()},
t AS (SELECT movieId, sum(rating) AS vote_sum, count(*) AS vote_count,
             sum(rating) / count(*) AS vote_average FROM r GROUP BY movieId),
c AS (SELECT avg(vote_average) AS c FROM t),
m AS (
  SELECT k.movieId, k.title, k.genre, t.vote_average, t.vote_count, t.vote_sum,
         (t.vote_sum + 1000 * c.c) / (t.vote_count + 1000) AS weighted_rating
  FROM k LEFT JOIN t ON k.movieId = t.movieId, c
  WHERE k.batch = (SELECT max(batch) FROM catalogue_rows))
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST, movieId) AS INTEGER)
         AS rank, movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
FROM m QUALIFY rank <= {TOP_K}
"""


def prior_history(spark: SparkSession, tables_dir: str,
                  m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """The prior C of each additive batch, how many movies it averaged, and how
    many movies that batch's catalogue lists.

    The refresh keeps every committed version, so the prior of batch b is
    recomputed from the movie table as it stood before b and b's ratings,
    as one plan over all batches.
    """
    store, _ = refreshed(spark, tables_dir, "additive", m=m, ratings="never")
    return priors_from_versions(store, tables.staged_ratings(spark, tables_dir),
                                tables.catalogue_rows(spark, tables_dir))


def priors_from_versions(store: TableStore, staged: DataFrame, catalogue_rows: DataFrame
                         ) -> DataFrame:
    spark = store.spark
    versions = list(store.after_batches().items())
    before = {b: start.movies for (_, start), (b, _) in zip(versions, versions[1:])}
    ratings_all = valid_batch_ratings(staged)
    catalogue_all = batch_catalogue(catalogue_rows)
    parts = []
    for b, movies_path in sorted(before.items()):
        s = stored_movies(spark.read.parquet(movies_path))
        totals = steps.accumulate(s, steps.movie_totals(one_batch(ratings_all, b)))
        parts.append(totals.where(F.col("vote_count") > 0)
                     .agg(F.avg("vote_average").alias("prior"),
                          F.count(F.lit(1)).alias("movies"))
                     .withColumn("batch", F.lit(b)))
    priors = parts[0]
    for p in parts[1:]:
        priors = priors.unionByName(p)
    listed = catalogue_all.groupBy("batch").agg(F.count(F.lit(1)).alias("catalogued"))
    return (priors.join(listed, "batch", "left")
            .select("batch", "prior", "movies",
                    F.coalesce(F.col("catalogued"), F.lit(0)).cast("long").alias("catalogued")))


def movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie of the refreshed table: votes, mean, score, and its ranks by
    score and by popularity (ties share a rank; nulls get none)."""
    movies = refreshed(spark, tables_dir, "additive", ratings="never")[1].select(
        "movieId", "title", "vote_count", "vote_average", "weighted_rating")
    ranked = rank_descending(movies, "weighted_rating", "score_rank")
    ranked = rank_descending(ranked, "vote_count", "popularity_rank")
    return ranked.select("movieId", "title", "vote_count", "vote_average", "weighted_rating",
                         "score_rank", "popularity_rank")


def compare_refresh_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive, per-batch and recompute results side by side per movie."""
    def part(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("movieId", F.col("vote_count").alias(f"{prefix}_count"),
                         F.col("weighted_rating").alias(f"{prefix}_score"))
    store = TableStore(spark, fresh_work_dir(spark, "compare-modes"))
    prepared = prepare_batches(store, tables.staged_ratings(spark, tables_dir),
                               tables.catalogue_rows(spark, tables_dir), f"{store.root}/quarantine")
    # Only recompute mode reads the ratings table.
    additive, batch, recompute = (
        part(refreshed(spark, tables_dir, mode, ratings="never", prepared=prepared)[1], mode)
        for mode in MODES)
    return (additive.join(batch, "movieId", "full").join(recompute, "movieId", "full")
            .where(F.col("movieId").isNotNull())
            .select("movieId", "additive_count", "additive_score", "batch_count",
                    "batch_score", "recompute_count", "recompute_score"))


def run_refresh(spark: SparkSession, tables_dir: str, m: float = DEFAULT_PRIOR_WEIGHT,
                store_root: str | None = None) -> DataFrame:
    """The whole load: raw rating and catalogue text to refreshed tables.

    Raw lines are cleaned (rejects quarantined), the accepted records
    become the staged batches, and the batches are applied additively.
    With ``store_root`` the tables live there: the first run starts them from
    the stored tables, and a later one, such as a restart after a failure,
    cleans and applies only the batches that are not in them yet.
    """
    store = TableStore(spark, store_root) if store_root else start_store(
        spark, tables_dir, "run-refresh")
    if store.latest() is None:
        adopt_tables(store, tables_dir)
    work, new = f"{store.root}/staging/{uuid.uuid4().hex[:12]}", F.col("batch") > store.last_batch()
    staged = clean_rating_lines(spark, tables.rating_lines(spark, tables_dir).where(new),
                                f"{work}/ratings").select(
        F.col("line_id").alias("seq"), "batch", "userId", "movieId", "rating", "ts")
    catalogue = clean_movie_lines(spark, tables.movie_lines(spark, tables_dir).where(new),
                                  f"{work}/movies").select(
        F.col("line_id").alias("row_id"), "batch", "movieId", "title", "genre")
    return load_batches(store, staged, catalogue, "additive", m, quarantine_dir=f"{work}/quarantine")


# Reference SQL of the refresh jobs. The load is sequential, so the SQL
# unrolls it: one group of common table expressions per batch, for the six
# load batches of the tables the tests use.
LOAD_BATCHES = range(1, 7)

_ADDITIVE_START = """
s0 AS MATERIALIZED (
  SELECT movieId, title, genre, vote_average, vote_count, vote_sum, weighted_rating
  FROM (SELECT *, row_number() OVER (
          PARTITION BY movieId
          ORDER BY vote_count DESC NULLS LAST, title ASC NULLS LAST, genre ASC NULLS LAST,
                   vote_average ASC NULLS LAST, vote_sum ASC NULLS LAST,
                   weighted_rating ASC NULLS LAST) AS pick
        FROM movie_state WHERE movieId IS NOT NULL)
  WHERE pick = 1)"""

_ADDITIVE_STEP = """
t{b} AS MATERIALIZED (
  SELECT movieId, sum(rating) AS n_sum, count(*) AS n_count FROM r WHERE batch = {b}
  GROUP BY movieId),
a{b} AS MATERIALIZED (
  SELECT coalesce(s.movieId, t.movieId) AS movieId,
         coalesce(s.vote_sum, 0) + coalesce(t.n_sum, 0) AS vote_sum,
         CAST(coalesce(s.vote_count, 0) + coalesce(t.n_count, 0) AS BIGINT) AS vote_count,
         CASE WHEN coalesce(s.vote_count, 0) + coalesce(t.n_count, 0) > 0
              THEN (coalesce(s.vote_sum, 0) + coalesce(t.n_sum, 0))
                   / (coalesce(s.vote_count, 0) + coalesce(t.n_count, 0)) END AS vote_average
  FROM s{p} s FULL OUTER JOIN t{b} t ON s.movieId = t.movieId),
c{b} AS MATERIALIZED (
  SELECT avg(vote_average) AS c, count(vote_average) AS movies FROM a{b}),
s{b} AS MATERIALIZED (
  SELECT * FROM s{p} WHERE movieId NOT IN (SELECT movieId FROM k WHERE batch = {b})
  UNION ALL
  SELECT k.movieId, k.title, k.genre, a.vote_average, a.vote_count, a.vote_sum,
         CASE WHEN a.vote_average IS NOT NULL
              THEN (a.vote_sum + 1000 * c.c) / (a.vote_count + 1000) END
  FROM k LEFT JOIN a{b} a ON k.movieId = a.movieId CROSS JOIN c{b} c
  WHERE k.batch = {b})"""


def additive_load_sql(inputs: str = f"{VALID_BATCH_RATINGS_CTE},{BATCH_CATALOGUE_CTE}") -> str:
    """CTEs r, k, s0 .. s6 of the additive load (s6 is the final movie table)."""
    steps_sql = ",".join(_ADDITIVE_STEP.format(b=b, p=b - 1) for b in LOAD_BATCHES)
    return f"WITH {inputs},{_ADDITIVE_START},{steps_sql}"


_LAST = max(LOAD_BATCHES)
MOVIE_COLUMNS_SQL = ("movieId, title, genre, vote_average, vote_count, vote_sum, "
                     "weighted_rating")

REFRESH_ADDITIVE_SQL = f"{additive_load_sql()}\nSELECT {MOVIE_COLUMNS_SQL} FROM s{_LAST}"

REFRESH_AND_RANK_SQL = f"""{additive_load_sql()}
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST, movieId) AS INTEGER)
         AS rank, {MOVIE_COLUMNS_SQL}
FROM s{_LAST} QUALIFY rank <= {TOP_K}
"""

MOVIE_REPORT_SQL = f"""{additive_load_sql()}
SELECT movieId, title, vote_count, vote_average, weighted_rating,
       CASE WHEN weighted_rating IS NOT NULL
            THEN rank() OVER (ORDER BY weighted_rating DESC NULLS LAST) END AS score_rank,
       CASE WHEN vote_count IS NOT NULL
            THEN rank() OVER (ORDER BY vote_count DESC NULLS LAST) END AS popularity_rank
FROM s{_LAST}
"""

PRIOR_HISTORY_SQL = additive_load_sql() + "\n" + "\nUNION ALL\n".join(
    f"SELECT {b} AS batch, c{b}.c AS prior, c{b}.movies AS movies, "
    f"(SELECT count(*) FROM k WHERE batch = {b}) AS catalogued FROM c{b}"
    for b in LOAD_BATCHES)

# The whole load from raw text: the accepted lines act as the staged batches.
_RAW_INPUTS = f"""{PARSED_RATING_LINES_CTE},{PARSED_MOVIE_LINES_CTE},
staged AS (SELECT line_id AS seq, batch, userId, movieId, rating, ts FROM p
           WHERE status = 'ok'),
r AS (
  SELECT batch, userId, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, userId, movieId ORDER BY seq DESC) AS pick
    FROM staged)
  WHERE pick = 1),
k AS (
  SELECT batch, movieId, title, genre FROM (
    SELECT batch, movieId, title, genres_text AS genre,
           row_number() OVER (PARTITION BY batch, movieId ORDER BY line_id DESC) AS pick
    FROM q WHERE status = 'ok')
  WHERE pick = 1)"""

RUN_REFRESH_SQL = f"{additive_load_sql(_RAW_INPUTS)}\nSELECT {MOVIE_COLUMNS_SQL} FROM s{_LAST}"

_BATCH_MODE_STEP = """
x{b} AS MATERIALIZED (
  SELECT movieId, count(*) AS vote_count, avg(rating) AS vote_average FROM r
  WHERE batch = {b} GROUP BY movieId),
c{b} AS MATERIALIZED (SELECT avg(vote_average) AS c FROM x{b}),
s{b} AS MATERIALIZED (
  SELECT * FROM s{p} WHERE movieId NOT IN (SELECT movieId FROM k WHERE batch = {b})
  UNION ALL
  SELECT k.movieId, k.title, k.genre, x.vote_average, x.vote_count,
         CAST(CAST((x.vote_count * x.vote_average + 1000 * c.c) / (x.vote_count + 1000)
                   AS FLOAT) AS DOUBLE)
  FROM k LEFT JOIN x{b} x ON k.movieId = x.movieId CROSS JOIN c{b} c
  WHERE k.batch = {b})"""

BATCH_MODE_LOAD_SQL = (
    f"WITH {VALID_BATCH_RATINGS_CTE},{BATCH_CATALOGUE_CTE},\n"
    "s0 AS (SELECT CAST(NULL AS BIGINT) AS movieId, CAST(NULL AS VARCHAR) AS title, "
    "CAST(NULL AS VARCHAR) AS genre, CAST(NULL AS DOUBLE) AS vote_average, "
    "CAST(NULL AS BIGINT) AS vote_count, CAST(NULL AS DOUBLE) AS weighted_rating "
    "WHERE false),"
    + ",".join(_BATCH_MODE_STEP.format(b=b, p=b - 1) for b in LOAD_BATCHES))

REFRESH_BATCH_MODE_SQL = (f"{BATCH_MODE_LOAD_SQL}\nSELECT movieId, title, genre, vote_average, "
                          f"vote_count, weighted_rating FROM s{_LAST}")

RECOMPUTE_LOAD_SQL = f"""WITH {VALID_BATCH_RATINGS_CTE},{BATCH_CATALOGUE_CTE},{_ADDITIVE_START},
src AS (SELECT userId, movieId, arg_max(rating, batch) AS rating FROM r
        GROUP BY userId, movieId),
ratings AS (
  SELECT t.userId, t.movieId, coalesce(src.rating, t.rating) AS rating
  FROM rating_state t LEFT JOIN src ON t.userId = src.userId AND t.movieId = src.movieId
  UNION ALL
  SELECT userId, movieId, rating FROM src
  WHERE NOT EXISTS (SELECT 1 FROM rating_state t
                    WHERE t.userId = src.userId AND t.movieId = src.movieId)),
stats AS (SELECT movieId, count(*) AS vote_count, sum(rating) AS vote_sum,
                 sum(rating) / count(*) AS vote_average
          FROM ratings WHERE NOT isnan(rating) GROUP BY movieId),
prior AS (SELECT avg(vote_average) AS c FROM stats),
listed AS (
  SELECT movieId, title, genre FROM (
    SELECT movieId, title, genre,
           row_number() OVER (PARTITION BY movieId ORDER BY batch DESC) AS pick
    FROM (SELECT 0 AS batch, movieId, title, genre FROM s0
          UNION ALL SELECT batch, movieId, title, genre FROM k))
  WHERE pick = 1),
s{_LAST} AS (
  SELECT l.movieId, l.title, l.genre, st.vote_average, st.vote_count, st.vote_sum,
         (st.vote_sum + 1000 * prior.c) / (st.vote_count + 1000) AS weighted_rating
  FROM listed l LEFT JOIN stats st ON l.movieId = st.movieId CROSS JOIN prior)"""

REFRESH_RECOMPUTE_SQL = f"{RECOMPUTE_LOAD_SQL}\nSELECT {MOVIE_COLUMNS_SQL} FROM s{_LAST}"

COMPARE_REFRESH_MODES_SQL = f"""
WITH additive AS ({REFRESH_ADDITIVE_SQL}),
batch_mode AS ({REFRESH_BATCH_MODE_SQL}),
recompute AS ({REFRESH_RECOMPUTE_SQL}),
ids AS (SELECT movieId FROM additive UNION SELECT movieId FROM batch_mode
        UNION SELECT movieId FROM recompute)
SELECT ids.movieId, a.vote_count AS additive_count, a.weighted_rating AS additive_score,
       b.vote_count AS batch_count, b.weighted_rating AS batch_score,
       c.vote_count AS recompute_count, c.weighted_rating AS recompute_score
FROM ids
LEFT JOIN additive a ON a.movieId = ids.movieId
LEFT JOIN batch_mode b ON b.movieId = ids.movieId
LEFT JOIN recompute c ON c.movieId = ids.movieId
WHERE ids.movieId IS NOT NULL
"""


def load_raw_files(spark: SparkSession, ratings_path: str, movies_path: str, store_root: str,
                   mode: str = "additive", m: float = DEFAULT_PRIOR_WEIGHT,
                   cached: bool = False) -> DataFrame:
    """The whole load from raw text files into the store at ``store_root``.

    Files are read as text, cleaned with rejects quarantined, and applied in
    batch order. The batch number comes from a ``batch=NN`` folder in the
    path; files without one form a new batch after all others.
    An empty store gets empty tables first; a filled one continues.
    """
    store = TableStore(spark, store_root)
    work = f"{store.root}/staging/{uuid.uuid4().hex[:12]}"
    staged = clean_rating_lines(spark, read_text_lines(spark, ratings_path),
                                f"{work}/ratings").select(
        F.col("line_id").alias("seq"), "batch", "userId", "movieId", "rating", "ts")
    catalogue = clean_movie_lines(spark, read_text_lines(spark, movies_path),
                                  f"{work}/movies").select(
        F.col("line_id").alias("row_id"), "batch", "movieId", "title", "genre")
    new = max([store.last_batch(), *batch_numbers(staged, catalogue)]) + 1
    staged, catalogue = (df.withColumn("batch", F.coalesce("batch", F.lit(new)))
                         for df in (staged, catalogue))
    return load_batches(store, staged, catalogue, mode, m, cached,
                        quarantine_dir=f"{work}/quarantine")
