"""Near copies by SimHash: fingerprints of word shingles that differ in few bits.

With at most d differing bits and d + 2 blocks, two blocks at least are
equal. Fingerprints are dealt out by every pair of blocks, so each close
pair meets under some key, and only those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.shared import connected_components, small, written

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits; each is 1 if more than half of the shingle hashes have it set.

    Words lie between ASCII white space, with A-Z in lower case. A text of
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED)
                          for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())),
                         np.uint64, n)
    # Bits are added as bytes, 255 hashes at a time so that no byte overflows.
    padded = np.zeros(-(-n // 255) * 255, "<u8")
    padded[:n] = hashes
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.add.reduce(bits.reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * sums > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 5) -> Column:
    """The fingerprint as a signed long with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(t, shingle) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))
    return of(text)


def join_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first row that close pairs with equal keys connect it to.

    ``keys`` are sorted. Rows are compared with the next row, the one after
    it, and so on while keys stay equal. Keys whose rows are all connected
    drop out, so a large group of copies takes few steps.
    """
    root = np.arange(len(keys))
    first = np.searchsorted(keys, keys)
    step, at = 1, np.arange(len(keys))
    while True:
        if step & (step - 1) == 0:
            apart = np.bincount(first[root != root[first]], minlength=len(keys)) > 0
            at = at[apart[first[at]]]
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return root
        far = at + step
        close = ((root[at] != root[far])
                 & (np.bitwise_count(prints[at] ^ prints[far]) <= distance))
        a, b = root[at[close]], root[far[close]]
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
        step += 1


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (fp, distinct) within ``distance`` bits.

    Each key gives one link per fingerprint at most, to the first one it is
    connected to, in place of all pairs. A task streams its
    keys and holds one key's fingerprints at a time beside the batch read.
    """
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1)
            for low, high in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(n), part[i], part[j])
                     for n, (i, j) in enumerate(combinations(range(blocks), 2))])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(key, fp):
            root = join_runs(key, fp.view(np.uint64), distance)
            own = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(fp[own]), pa.array(fp[root[own]])],
                                              ["a", "b"])

        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            fp = np.concatenate((fp, batch.column(1).to_numpy()))
            if len(key):
                whole = np.searchsorted(key, key[-1])       # the last key may go on
                yield linked(key[:whole], fp[:whole])
                key, fp = key[whole:], fp[whole:]
        yield linked(key, fp)

    return (prints.select(F.explode(keys).alias("key"), "fp").repartition("key")
            .sortWithinPartitions("key", "fp").mapInArrow(links, "a long, b long").distinct())


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fp, root) for the distinct fingerprints that are close to another one."""
    links = close_links(prints.select("fp").distinct(), distance)
    return connected_components(links).select(F.col("node").alias("fp"), "root")


def group_near_copies(docs: DataFrame, shingle: int = 5, distance: int = 3,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fp, component): rows linked by fingerprints up to ``distance`` bits apart.

    ``component`` is the smallest id that a row reaches over such links. Null
    and empty texts have fingerprint 0 and are linked like any other; rows
    with null or repeated ids keep their rows, and a null id is never the
    smallest unless a whole group has none. Equal fingerprints are compared
    once, however many rows share them.
    """
    prints = written(docs.select(F.col(id_column).alias("id"),
                                 fingerprint_column(F.col(text_column), shingle).alias("fp")),
                     "fingerprints")
    least = prints.groupBy("fp").agg(F.min("id").alias("least"))
    groups = fingerprint_groups(prints, distance)
    least = (least.join(groups, "fp", "left")
             .select("fp", F.coalesce("root", "fp").alias("root"), "least"))
    roots = least.groupBy("root").agg(F.min("least").alias("component"))
    named = least.join(roots, "root").select("fp", "component")
    return prints.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component")


def drop_near_copies(docs: DataFrame, shingle: int = 5, distance: int = 3,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Of rows that repeat an id, the one whose text hashes lowest stays; of
    wholly equal rows, one. Null ids come last.
    """
    own = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column),
                   F.monotonically_increasing_id())
    rows = written(docs.withColumn("__fp", fingerprint_column(F.col(text_column), shingle))
                   .withColumn("__row", own), "fingerprinted")
    best = rows.groupBy(F.col("__fp").alias("fp")).agg(F.min("__row").alias("row"))
    groups = fingerprint_groups(best, distance)
    best = (best.join(groups, "fp", "left")
            .groupBy(F.coalesce("root", "fp")).agg(F.min("row").alias("row")))
    numbers = rows.select(F.col("__row.col4").alias("dropped"))
    dropped = small(numbers.join(best.select(F.col("row.col4").alias("dropped")), "dropped", "left_anti"),
                    "near-copies")
    return (rows.join(dropped, F.col("__row.col4") == F.col("dropped"), "left_anti")
            .select(*docs.columns))
