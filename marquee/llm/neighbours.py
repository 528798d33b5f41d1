"""Nearest vectors by cosine, through neighbour graphs that improve themselves.

The vectors are dealt into shards, each with a graph of its own. There, every
vector starts with links to the nearest ones of two small groups. In each round,
vectors that are linked to a common one are compared with each other, and each
keeps its nearest: a neighbour of a neighbour is often a neighbour. A query walks
the graph of every shard, always on from the best vectors seen. No task holds
more than one shard and a block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import written

LINKS = 20                  # nearest ones that a vector keeps
BACK = 20                   # links from others that count as its own as well
GROUP = 400                 # vectors compared with each other at the start
ROUNDS = 4
PENDING = 1_000_000         # links found in a round before each vector keeps its nearest
SHARDS = 24                 # graphs, as long as their sizes stay within the next two
SMALLEST, LARGEST = 10_000, 100_000
BEAM = 100                  # best vectors that a search goes on from, at first
STEP = 50                   # of these, so many are followed at once
BLOCK = 50_000              # queries that a task holds
AUDITED = 200               # queries that are compared with all vectors
RECALL = 0.93               # share of their nearest vectors that the search must find

Links = tuple[np.ndarray, np.ndarray, np.ndarray]           # from, to, cosine


def packed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes, as an Arrow column."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def unpacked(column: pa.Array, kind: str) -> np.ndarray:
    """The rows that ``packed`` was given."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    return data.view(kind).reshape(len(column), -1)


def best(rows: DataFrame, by: str, most: int, *order: Column) -> DataFrame:
    """The first ``most`` rows of each ``by``; tasks drop what can't be among them first."""
    nth = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("nth", nth).where(F.col("nth") <= most).drop("nth")


def nth_of(owners: np.ndarray) -> np.ndarray:
    """Each place's number among those of its owner, from 0; equal owners lie together."""
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    return np.arange(len(owners)) - np.repeat(first, np.diff(np.append(first, len(owners))))


def nearest_links(found: list[Links]) -> Links:
    """The ``LINKS`` nearest different ones of each vector, nearest first."""
    a, b, like = (np.concatenate(x) for x in zip(*found))
    key = a.astype(np.int64) << 32 | b
    order = np.argsort(key, kind="stable")
    order = order[np.flatnonzero(np.diff(key[order], prepend=-1))]
    order = order[np.lexsort((-like[order], a[order]))]
    order = order[nth_of(a[order]) < LINKS]
    return a[order], b[order], like[order]


class Sides:
    """Vectors grouped by the side of some planes they lie on, drawn twice."""

    def __init__(self, sides: np.ndarray):
        self.bits = max(0, int(np.ceil(np.log2(max(len(sides), 1) / GROUP))))
        self.turns = []
        for turn in range(2):
            own = self.side(sides, turn)
            order = np.argsort(own, kind="stable").astype(np.int32)
            self.turns.append((order, np.searchsorted(own[order], np.arange((1 << self.bits) + 1))))

    def side(self, sides: np.ndarray, turn: int) -> np.ndarray:
        return sides >> 32 * turn & (1 << self.bits) - 1

    def groups(self) -> Iterator[np.ndarray]:
        """All groups; a side with too many vectors is dealt out into several."""
        for order, ends in self.turns:
            for start, end in zip(ends, ends[1:]):
                parts = -(-(end - start) // GROUP)
                yield from (order[start + part:end:parts] for part in range(parts))

    def beside(self, sides: np.ndarray) -> np.ndarray:
        """Up to ``GROUP`` vectors on each of the two sides that a query lies on."""
        found = []
        for turn, (order, ends) in enumerate(self.turns):
            side = self.side(sides, turn)
            found.append(order[ends[side]:ends[side + 1]:max(1, -(-(ends[side + 1] - ends[side]) // GROUP))])
        return np.concatenate(found)


def first_links(x: np.ndarray, sides: Sides) -> Links:
    """Links within groups of vectors; drawing the groups twice ties them together."""
    found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, "f4"))]
    for ids in sides.groups():
        like = x[ids] @ x[ids].T
        np.fill_diagonal(like, -np.inf)
        most = min(LINKS, len(ids) - 1)
        if most:
            near = np.argpartition(-like, most - 1, axis=1)[:, :most]
            found.append((np.repeat(ids, most), ids[near].ravel(), np.take_along_axis(like, near, 1).ravel()))
    return nearest_links(found)


def both_ways(count: int, links: Links) -> np.ndarray:
    """Each vector's linked ones, and up to ``BACK`` others linked to it; -1 where there are fewer."""
    a, b, _ = links
    table = np.full((count, LINKS + BACK), -1, np.int32)
    table[a, nth_of(a)] = b
    one_way = ~np.isin(b.astype(np.int64) << 32 | a, a.astype(np.int64) << 32 | b)
    a, b = a[one_way], b[one_way]
    order = np.random.default_rng(1).permutation(len(a))
    order = order[np.argsort(b[order], kind="stable")]
    nth = nth_of(b[order])
    order, nth = order[nth < BACK], nth[nth < BACK]
    table[b[order], LINKS + nth] = a[order]
    return table


def improved(x: np.ndarray, links: Links) -> Links:
    """``links`` after one round of comparing the neighbours of each vector."""
    around = both_ways(len(x), links)
    found, pending, least = [links], 0, None
    for start in range(0, len(x), 256):
        if least is None:                                   # what a link must beat to be kept
            least = np.full(len(x), -2, "f4")
            last = nth_of(links[0]) == LINKS - 1
            least[links[0][last]] = links[2][last]
        rows = around[start:start + 256]
        held = x[rows]
        like = held @ held.transpose(0, 2, 1)
        good = (like > least[rows][:, :, None]) & (rows >= 0)[:, :, None] & (rows >= 0)[:, None]
        group, i, j = np.nonzero(good)
        a, b, like = rows[group, i], rows[group, j], like[group, i, j]
        new = a != b
        found.append((a[new], b[new], like[new]))
        pending += len(found[-1][0])
        if pending > PENDING:
            links = nearest_links(found)
            found, pending, least = [links], 0, None
    return nearest_links(found)


def walk(x: np.ndarray, around: np.ndarray, query: np.ndarray, near: np.ndarray, beam: int
         ) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` vectors and cosines that a query reaches from those ``near``."""
    fresh = np.ones(len(x) + 1, bool)
    fresh[-1] = False                                       # stands for missing links
    place = np.empty(len(x) + 1, np.int32)
    ids, like, open_, least = np.empty(0, np.int32), np.empty(0, "f4"), np.empty(0, bool), -2.0
    while len(near):
        near = near[fresh[near]]
        place[near] = np.arange(len(near))
        near = near[place[near] == np.arange(len(near))]    # each one once
        fresh[near] = False
        close = x.take(near, 0) @ query
        good = close > least
        ids, like = np.concatenate((ids, near[good])), np.concatenate((like, close[good]))
        open_ = np.concatenate((open_, np.ones(len(ids) - len(open_), bool)))
        if len(ids) > beam:
            top = np.argpartition(like, -beam)[-beam:]
            ids, like, open_, least = ids[top], like[top], open_[top], like[top[0]]
        turn = np.flatnonzero(open_)
        if len(turn) > STEP:
            turn = turn[np.argpartition(like[turn], -STEP)[-STEP:]]
        open_[turn] = False
        near = around[ids[turn]].ravel()
    return ids, like


def with_graph(shard: pa.Table) -> pa.Table:
    """A shard's vectors by id, each with the places of its linked ones."""
    shard = shard.sort_by("node").combine_chunks()
    x = unpacked(shard["vector"].combine_chunks(), "f4")
    links = first_links(x, Sides(shard["sides"].to_numpy()))
    for _ in range(ROUNDS):
        links = improved(x, links)
    return shard.append_column("around", packed(both_ways(len(x), links)))


def searched(graphs: DataFrame, asked: DataFrame, shards: int, beam: int, most: int) -> DataFrame:
    """(asked, node, like): the ``most`` nearest vectors that each query finds in each shard."""
    blocks = max(1, -(-asked.count() // BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    queries = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"),
                           "node", "vector", "sides", F.lit(None).cast("binary").alias("around"),
                           F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))

    def search(rows: pa.Table) -> pa.Table:
        shard = rows.filter(rows["around"].is_valid()).sort_by("node")
        own = rows.filter(rows["around"].is_null())
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "f4"))]
        if len(shard) and len(own):
            nodes, ids = shard["node"].to_numpy(), own["node"].to_numpy()
            x, queries = (unpacked(t["vector"].combine_chunks(), "f4") for t in (shard, own))
            around = unpacked(shard["around"].combine_chunks(), "i4")
            groups = Sides(shard["sides"].to_numpy())
            at = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1).astype(np.int32)
            for n, side in enumerate(own["sides"].to_numpy()):
                starts = np.concatenate((groups.beside(side), at[n:n + 1]))
                near, like = walk(x, around, queries[n], starts, beam)
                top = np.argsort(-like, kind="stable")[:most]
                found.append((np.full(len(top), ids[n]), nodes[near[top]], like[top]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["asked", "node", "like"])

    # More ranges than shards, so that each shard is a task of its own.
    rows = graphs.select("*", every).unionByName(queries)
    return (rows.repartitionByRange(4 * shards * blocks, "shard", "block").groupBy("shard", "block")
            .applyInArrow(search, "asked long, node long, like float"))


def nearest_of(nodes: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """(asked, least, n): the ``k``-th largest cosine of each query with all other vectors."""
    ids, queries = asked["node"].to_numpy(), unpacked(asked["vector"].combine_chunks(), "f4")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = queries @ unpacked(batch.column(1), "f4").T
            like[ids[:, None] == batch.column(0).to_numpy()] = -2           # itself
            like = -np.partition(-like, min(k, like.shape[1]) - 1, axis=1)[:, :k]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, like.shape[1])), pa.array(like.ravel())],
                                             ["asked", "like"])

    every = nodes.select("node", "vector").mapInArrow(compare, "asked long, like float").where("like > -2")
    return best(every, "asked", k, F.desc("like")).groupBy("asked").agg(
        F.min("like").alias("least"), F.count("*").alias("n"))


def recall(found: DataFrame, true: DataFrame) -> float:
    """The share of the nearest vectors in ``true`` that ``found`` holds."""
    hits = (found.where("asked <> node").join(F.broadcast(true), "asked")
            .where(F.col("like") >= F.col("least") - 1e-6).groupBy("asked", "n").count())
    return ((hits.agg(F.sum(F.least("count", "n"))).first()[0] or 0)
            / max(1, true.agg(F.sum("n")).first()[0] or 0))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0),
                       lambda total, x: total + x)


def nearest_vectors(vectors: DataFrame, wanted: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query, rank, id, score): the ``k`` nearest other rows of each row that is ``wanted``.

    Nearness is the cosine in double precision, ties go to the smaller id, and
    ranks start at 1. The graphs hold every vector. Some queries are also
    compared with all vectors, and the search keeps more candidates until it
    finds ``RECALL`` of their nearest ones.

    Vectors that are null, zero, or hold null or endless components take no
    part, and neither do rows with a null id; ids must be unique. A shorter
    vector counts as filled up with zeros. Equal vectors are one place in the
    graph, where only the smallest ids are listed, as no query needs more.
    With fewer than ``k`` other rows, all are returned.
    """
    spark = vectors.sparkSession
    rows = written(vectors.select(F.col(id_column).cast("long").alias("id"), wanted.alias("wanted"),
                                  F.col(vector_column).cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & _usable(F.col("vector"))), "vectors")
    least = rows.groupBy("vector").agg(F.min("id").alias("node"))
    width, count = least.agg(F.max(F.size("vector")), F.count("*")).first()
    planes = np.random.default_rng(1).standard_normal((width or 0, 64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            x = x / np.abs(x).max(axis=1, keepdims=True)             # squares of very large ones overflow
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            sides = np.packbits(x @ planes > 0, axis=1).view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(x.astype("f4")), pa.array(sides)],
                                             ["node", "vector", "sides"])

    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector"))).alias("vector")
    nodes = written(least.select("node", filled).mapInArrow(
        pack, "node long, vector binary, sides long"), "nodes")
    shards = max(1, -(-count // LARGEST), min(SHARDS, -(-count // SMALLEST)))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(shards)))
    graphs = written(dealt.repartitionByRange(4 * shards, "shard").groupBy("shard").applyInArrow(
        with_graph, "node long, vector binary, sides long, shard long, around binary"), "graphs")

    named = written(rows.join(least, "vector").select("id", "node", "wanted"), "names")
    copies = best(named, "node", k + 1, F.col("id")).select("node", "id")
    asked = written(named.where("wanted").select("node").distinct().join(nodes, "node"), "asked")
    some = asked.orderBy(F.xxhash64("node"), "node").limit(AUDITED)
    audited = some.toArrow()
    if not len(audited):
        return spark.createDataFrame([], "query long, rank int, id long, score double")
    true = written(nearest_of(nodes, audited, k), "nearest")
    beam = BEAM if shards > 1 else 3 * BEAM                 # costs little in a small table
    while (beam * shards < count
           and recall(searched(graphs, some, shards, beam, k + 1), true) < RECALL):
        beam *= 2
    # Some more than needed, as 4-byte floats may order close ones otherwise.
    most = 2 * k + 6
    pairs = written(best(searched(graphs, asked, shards, beam, most), "asked", most, F.desc("like"),
                         F.col("node")).select("asked", "node"), "found")

    originals = least.select("node", "vector")
    scored = (pairs.join(originals.select("node", F.col("vector").alias("x")), "node")
              .join(originals.select(F.col("node").alias("asked"), F.col("vector").alias("y")), "asked")
              .select("asked", "node", (_dot("x", "y") / F.sqrt(_dot("x", "x")) / F.sqrt(_dot("y", "y")))
                      .alias("score")))
    order = (F.desc("score"), F.col("id"))
    near = best(scored.join(copies, "node"), "asked", k + 1, *order).select("asked", "id", "score")
    queries = named.where("wanted").select(F.col("id").alias("query"), F.col("node").alias("asked"))
    ranked = queries.join(near, "asked").where(F.col("query") != F.col("id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return (ranked.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
