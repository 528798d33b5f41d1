"""The stored movie and ratings tables: versioned Parquet with commit records.

Overwriting a Parquet folder that the same plan reads destroys the input,
so a refresh never writes in place. Each write goes to a new folder, and
only after both tables of a step are written does the store append one
commit record naming them. Readers follow the latest commit, so a failed
step leaves the previous tables readable, and a restarted load resumes at
the first batch without a commit. Nothing is ever deleted.

Layout below the root::

    movies/<step>-<token>/     a version of the movie table
    ratings/<step>-<token>/    a version of the ratings table
    _commits/                  one Parquet row per committed step
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas

MOVIES = "movies"
RATINGS = "ratings"

COMMIT_SCHEMA = T.StructType([
    T.StructField("step", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), True),
    T.StructField("movies", T.StringType(), True),
    T.StructField("ratings", T.StringType(), True),
    T.StructField("note", T.StringType(), True),
])


class SchemaMismatch(ValueError):
    """A stored table's columns do not fit the requested refresh mode."""


@dataclass(frozen=True)
class Commit:
    step: int
    batch: int | None
    movies: str | None
    ratings: str | None
    note: str | None


def _write_new(df: DataFrame, path: str | None, partition_by: tuple[str, ...] = ()) -> None:
    if path is None:
        df.write.format("noop").mode("overwrite").save()
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_concurrently(writes: list[tuple[DataFrame, str, tuple[str, ...]]]) -> None:
    """Write independent DataFrames to new Parquet folders as concurrent jobs.

    Each entry is (frame, folder, partition columns); a folder of None only
    computes the frame (filling its cache, if persisted). Returns once all
    are written; the first failure is raised after the others finish.
    """
    if len(writes) == 1:
        _write_new(*writes[0])
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        done = [pool.submit(inheritable_thread_target(w[0].sparkSession)(_write_new), *w)
                for w in writes]
        for future in done:
            future.result()


class TableStore:
    """The movie and ratings tables of one deployment, under ``root``.

    One loader writes a store at a time; it reads the commit records once
    and then remembers the commits it makes itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: Commit | None = None
        self._loaded = False

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self) -> Commit | None:
        """The latest commit record, or None for a store never written."""
        if not self._loaded:
            commits = self._commits()
            row = (None if commits is None else
                   commits.orderBy(F.col("step").desc()).limit(1).collect())
            self._latest = Commit(**row[0].asDict()) if row else None
            self._loaded = True
        return self._latest

    def last_batch(self) -> int:
        """The batch the current tables include; 0 if none or after a restore."""
        commit = self.latest()
        return 0 if commit is None or commit.batch is None else int(commit.batch)

    def note_of(self, batch: int) -> str | None:
        """The note of the commit that last applied ``batch``."""
        commits = self._commits()
        row = None if commits is None else (
            commits.where((F.col("batch") == batch) & F.col("note").isNotNull()
                          & (F.col("note") != "ratings")).orderBy(F.col("step").desc()).first())
        return None if row is None else row["note"]

    def written_by_load(self, table: str) -> bool:
        """Whether a load step wrote the table's current version, not an adoption or restore.

        Later commits that keep the version don't change the answer.
        """
        commits = self._commits()
        first = None if commits is None or not self.exists(table) else (
            commits.where(F.col(table) == self.path(table)).orderBy("step").first())
        return first is not None and bool(first.batch)

    def after_batches(self) -> dict[int, Commit]:
        """The tables right after each batch, in order, since they were last set; 0 is the start."""
        commits = self._commits()
        versions: dict[int, Commit] = {}
        for row in [] if commits is None else commits.orderBy("step").collect():
            commit = Commit(**row.asDict())
            if commit.batch:
                versions.setdefault(commit.batch, commit)
            elif not versions or versions[0].movies != commit.movies:
                versions = {0: commit}
        return versions

    def path(self, table: str) -> str | None:
        commit = self.latest()
        return None if commit is None else getattr(commit, table)

    def exists(self, table: str) -> bool:
        return self.path(table) is not None

    def read(self, table: str) -> DataFrame:
        """Current contents of a table."""
        location = self.path(table)
        if location is None:
            raise FileNotFoundError(f"no {table} table in {self.root}")
        return self.spark.read.parquet(location)

    def _new_location(self, table: str, step: int) -> str:
        return f"{self.root}/{table}/{step:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, movies: DataFrame | str | None = None,
               ratings: DataFrame | str | None = None, batch: int | None = None,
               note: str | None = None) -> Commit:
        """Write the given tables to new folders, then record one commit.

        A table given as a DataFrame is written; one given as a path is
        adopted as it is; one not given keeps its current version. Two
        tables are written by concurrent Spark jobs; the commit record is
        appended only after both succeed.
        """
        previous = self.latest()
        step = 1 if previous is None else previous.step + 1
        locations = {}
        writes = []
        for table, value in ((MOVIES, movies), (RATINGS, ratings)):
            if value is None:
                locations[table] = None if previous is None else getattr(previous, table)
            elif isinstance(value, str):
                locations[table] = value
            else:
                location = self._new_location(table, step)
                writes.append((value, location))
                locations[table] = location
        if writes:
            write_concurrently([(df, path, ()) for df, path in writes])
        if batch is None and previous is not None:
            batch = previous.batch
        record = Commit(step, batch, locations[MOVIES], locations[RATINGS], note)
        (self.spark.createDataFrame([tuple(record.__dict__.values())], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.commits_path))
        self._latest, self._loaded = record, True
        return record

    def create_if_absent(self, mode: str = "additive") -> None:
        """Create each missing table empty with the mode's schema; check the rest.

        An existing movie table whose columns do not fit the mode fails the
        call before anything is written.
        """
        self.check_mode(mode)
        empty_movies = (None if self.exists(MOVIES) else
                        self.spark.createDataFrame([], schemas.movie_schema(mode)))
        empty_ratings = (None if self.exists(RATINGS) else
                         self.spark.createDataFrame([], schemas.RATINGS))
        if empty_movies is not None or empty_ratings is not None:
            self.commit(empty_movies, empty_ratings, note="create")

    def check_mode(self, mode: str) -> None:
        """Fail when the stored movie table's columns do not fit ``mode``."""
        if not self.exists(MOVIES):
            return
        have = set(self.read(MOVIES).columns)
        want = set(schemas.movie_schema(mode).fieldNames())
        if have != want:
            missing, extra = sorted(want - have), sorted(have - want)
            raise SchemaMismatch(
                f"stored movie table does not fit mode {mode!r}: "
                f"missing {missing}, unexpected {extra}")

    def restore(self, movies: DataFrame | None = None, ratings: DataFrame | None = None
                ) -> Commit:
        """Replace tables with exact copies of saved ones, whatever they held."""
        return self.commit(movies, ratings, batch=0, note="restore")


EPOCH_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("mark", T.LongType(), True),
])


class EpochLog:
    """A result table written once per streaming epoch, with commit records.

    Each epoch's rows go to a new folder; a commit row (epoch, folder and an
    optional numeric mark such as the latest event time) is appended after
    the write. A re-run epoch that is already committed is skipped. With
    ``append`` the table is the union of all committed folders; otherwise
    it is the latest one.
    """

    def __init__(self, spark: SparkSession, root: str, append: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.append = append
        self._commits: list[tuple[int, str, int | None]] | None = None

    def _load(self) -> list[tuple[int, str, int | None]]:
        if self._commits is None:
            try:
                rows = (self.spark.read.schema(EPOCH_SCHEMA).parquet(f"{self.root}/_commits")
                        .orderBy("epoch").collect())
                self._commits = [(r.epoch, r.path, r.mark) for r in rows]
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._commits = []
        return self._commits

    def committed(self, epoch: int) -> bool:
        commits = self._load()
        return bool(commits) and epoch <= commits[-1][0]

    def mark(self) -> int | None:
        commits = self._load()
        return commits[-1][2] if commits else None

    def read(self, schema: T.StructType | str) -> DataFrame:
        commits = self._load()
        paths = [p for _, p, _ in commits] if self.append else [p for _, p, _ in commits[-1:]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, df: DataFrame, epoch: int, mark: int | None = None,
               partition_by: tuple[str, ...] = ()) -> None:
        if self.committed(epoch):
            return
        path = f"{self.root}/{epoch:09d}-{uuid.uuid4().hex[:8]}"
        _write_new(df, path, partition_by)
        (self.spark.createDataFrame([(int(epoch), path, mark)], EPOCH_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits"))
        self._load().append((int(epoch), path, mark))
