"""Balanced shards by histogram sort.

Rows are ordered by a hash of their text, so that equal texts lie together,
and cut into shards of nearly equal bytes. The cuts come from exact counts:
each round sums the bytes in equal sub-ranges of the key ranges where cuts
are still open, keeps the one sub-range that holds each cut, and goes on
inside it until that sub-range is small enough. Then the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written
from marquee.operators.ordinals import sorted_row_numbers

DIGIT = 10                  # bits of the key each round looks at
KEY_BITS = 60               # bits of each of the two key columns
LEVELS = KEY_BITS // DIGIT


def _prefix(column: str, digits: int) -> Column:
    return F.shiftrightunsigned(F.col(column), KEY_BITS - DIGIT * digits)


def find_cuts(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The smallest (k1, k2) of each shard but the first.

    ``keys`` has non-negative ``k1`` and ``k2`` below 2**60 and ``size``.
    A cut is settled when its sub-range holds at most ``tolerance`` of a
    shard's bytes, or cannot be divided further. At most
    (shards - 1) * 1024 sums come to the driver in a round.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    goals = [total * j / shards for j in range(1, shards)]
    # For each cut: digits known, their values in k1 and k2, bytes before that range.
    open_cuts = {j: (0, 0, 0) for j in range(len(goals))}
    cuts: dict[int, tuple[int, int]] = {}
    for level in range(2 * LEVELS):
        if not open_cuts:
            break
        first, digits = level < LEVELS, level % LEVELS + 1
        ranges = {(p, q) for p, q, _ in open_cuts.values()}
        if first:
            at = [_prefix("k1", digits - 1).alias("p"), F.lit(0).cast("long").alias("q")]
            digit = _prefix("k1", digits)
        else:
            at = [F.col("k1").alias("p"), _prefix("k2", digits - 1).alias("q")]
            digit = _prefix("k2", digits)
        rows = keys.select(*at, digit.bitwiseAND((1 << DIGIT) - 1).alias("digit"), "size")
        if level:
            rows = rows.where(F.col("p").isin([p for p, _ in ranges])
                              & F.col("q").isin([q for _, q in ranges]))
        sums: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for p, q, d, size in rows.groupBy("p", "q", "digit").agg(F.sum("size")).collect():
            sums.setdefault((p, q), []).append((d, size))
        for j, (p, q, before) in list(open_cuts.items()):
            below = before
            for d, size in sorted(sums.get((p, q), [])):
                if below + size >= goals[j]:
                    break
                below += size
            if first:
                low, high = ((p << DIGIT) + d, 0), ((p << DIGIT) + d + 1, 0)
            else:
                low, high = (p, (q << DIGIT) + d), (p, (q << DIGIT) + d + 1)
            if size <= tolerance * total / shards or level == 2 * LEVELS - 1:
                edge = low if goals[j] - below < below + size - goals[j] else high
                shift = KEY_BITS - DIGIT * digits
                cuts[j] = (edge[0] << shift, 0) if first else (edge[0], edge[1] << shift)
                del open_cuts[j]
            else:
                open_cuts[j] = (*low, below)
                if level == LEVELS - 1:     # one hash value is left: go on in k2
                    open_cuts[j] = (low[0], 0, below)
    return [cuts[j] for j in sorted(cuts)]


def shard_by_bytes(docs: DataFrame, shards: int = 40, overhead: int = 16,
                   tolerance: float = 0.01, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Deal rows into ``shards`` shards of nearly equal bytes, copies side by side.

    Returns the id, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from
    0 without gaps. Other columns are ignored. A null text counts as empty,
    null or repeated ids are ordinary rows, and an empty table gives an empty
    result. Rows are never divided, so a shard can miss its share by about
    one row. A group of equal texts is cut only where it crosses a boundary
    that tolerance can't move.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    keys = written(docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("k1"),
        F.monotonically_increasing_id().alias("k2")), "shard-keys")
    cuts = find_cuts(keys, shards, tolerance)
    shard = F.lit(0)
    for k1, k2 in cuts:
        after = (F.col("k1") > k1) | ((F.col("k1") == k1) & (F.col("k2") >= k2))
        shard = shard + after.cast("int")
    placed = sorted_row_numbers(keys.withColumn("shard", shard),
                                [F.col("k1"), F.col("k2")], "place")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return (placed.join(F.broadcast(starts), "shard")     # one row per shard
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("start")).alias("slot")))
