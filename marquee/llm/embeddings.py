"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Each shard of vectors gets a layered graph in which every vector is linked
to a few near ones. A search walks from a fixed entry toward the query and
keeps a beam of the best vectors seen. Every vector is looked up in every
shard of its label. A sample of the look-ups is compared with all vectors
of the shard, and the beam is widened until they agree.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import connected_components, written

LINKS = 12                  # links of a vector per layer; twice that in the lowest
BEAM = 48                   # vectors kept in a search, at first
TOGETHER = 256              # queries or insertions worked on at once
AUDITED = 200               # look-ups per pair of shards that are checked, at first
TRUE_LINKS = 50             # true links that make a check telling
RECALL = 0.99               # share of the true links that they must find


def _pairs(rows: np.ndarray, near: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, vector) for linked vectors that a row sees for the first time."""
    rows = np.repeat(rows, near.shape[1])
    near = near.ravel()
    fresh = near >= 0
    fresh[fresh] = ~seen[rows[fresh], near[fresh]]
    both = np.unique(rows[fresh] * np.int64(seen.shape[1]) + near[fresh])
    rows, near = np.divmod(both, seen.shape[1])
    seen[rows, near] = True
    return rows, near


class NearGraph:
    """A hierarchical navigable small-world graph over unit vectors.

    ``saved`` is what ``save`` gave for a graph over the same vectors.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 1, saved: bytes | None = None):
        self.vectors = vectors.astype("f4")
        if saved is not None:
            self.links, self.entry = pickle.loads(saved)
            return
        n = len(vectors)
        chance = np.random.default_rng(seed).random(n)
        self.levels = np.minimum(-np.log(1 - chance) / np.log(LINKS), 5).astype(int)
        self.links = [np.full((n, LINKS * (1 if level else 2)), -1, np.int32)
                      for level in range(self.levels.max(initial=0) + 1)]
        order = np.argsort(-self.levels, kind="stable")     # the first one is the entry
        self.entry = order[:1]
        for start in range(0, n, TOGETHER):
            self._insert(order[start:start + TOGETHER], start > 0)

    def save(self) -> bytes:
        return pickle.dumps((self.links, self.entry))

    def _insert(self, new: np.ndarray, some: bool) -> None:
        queries = self.vectors[new]
        starts = np.repeat(self.entry[None], len(new), 0)
        for level in range(len(self.links) - 1, -1, -1):
            near, close = starts, None
            if some:
                near, close, _ = self.beam(queries, starts, level, BEAM)
                starts = near[:, :4]
            here = np.flatnonzero(self.levels[new] >= level)
            if not len(here):
                continue
            # Vectors inserted together are candidates for each other as well.
            own = np.repeat(new[here][None], len(here), 0)
            like = queries[here] @ queries[here].T
            np.fill_diagonal(like, -np.inf)
            if some:
                own, like = np.hstack((near[here], own)), np.hstack((close[here], like))
            chosen = self._choose(queries[here], own, like, LINKS)
            self.links[level][new[here], :LINKS] = chosen
            self._link_back(level, new[here], chosen)

    def _choose(self, queries: np.ndarray, ids: np.ndarray, like: np.ndarray, most: int
                ) -> np.ndarray:
        """Up to ``most`` near vectors per row, first those nearer to it than to each other."""
        order = np.argsort(-like, axis=1, kind="stable")[:, :3 * most]
        ids, like = np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
        valid = np.isfinite(like) & (ids >= 0)
        vectors = self.vectors[np.where(valid, ids, 0)]
        between = np.einsum("bid,bjd->bij", vectors, vectors)
        kept = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            nearer = (kept & (between[:, i] > like[:, i, None])).any(1)
            kept[:, i] = valid[:, i] & ~nearer
        rank = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")
        ids = np.where(valid, ids, -1)
        found = np.take_along_axis(ids, rank, 1)[:, :most]
        return np.pad(found, ((0, 0), (0, most - found.shape[1])), constant_values=-1)

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        rows = np.repeat(new, chosen.shape[1])
        to = chosen.ravel()
        rows, to = rows[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        rows, to = rows[order], to[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        if not len(nodes):
            return
        table = self.links[level]
        fresh = np.full((len(nodes), counts.max()), -1)
        fresh[np.repeat(np.arange(len(nodes)), counts), np.arange(len(to))
              - np.repeat(first, counts)] = rows
        fresh[(fresh[:, :, None] == table[nodes][:, None]).any(2)] = -1
        ids = np.hstack((table[nodes], fresh))
        like = np.einsum("bd,bjd->bj", self.vectors[nodes], self.vectors[np.maximum(ids, 0)])
        like[ids < 0] = -np.inf
        table[nodes] = self._choose(self.vectors[nodes], ids, like, table.shape[1])

    def beam(self, queries: np.ndarray, starts: np.ndarray, level: int, width: int,
             hits: list | None = None, least: float = 0.0
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and cosines of the best ``width`` vectors, best first, and all vectors seen.

        ``hits`` collects (rows, ids) of every vector seen within ``least``,
        also of those that the beam has no room for.
        """
        count, links = len(queries), self.links[level]
        seen = np.zeros((count, len(self.vectors)), bool)
        ids = np.full((count, width), -1)
        like = np.full((count, width), -np.inf, "f4")
        open_ = np.zeros((count, width), bool)
        rows, near = _pairs(np.arange(count), starts, seen)
        while len(rows):
            close = np.einsum("id,id->i", queries[rows], self.vectors[near])
            if hits is not None:
                hits.append((rows[close >= least], near[close >= least]))
            touched, first, counts = np.unique(rows, return_index=True, return_counts=True)
            place = (np.repeat(np.arange(len(touched)), counts),
                     np.arange(len(rows)) - np.repeat(first, counts))
            more = np.full((len(touched), counts.max()), -1)
            scores = np.full(more.shape, -np.inf, "f4")
            more[place], scores[place] = near, close
            all_ids, all_like = np.hstack((ids[touched], more)), np.hstack((like[touched], scores))
            all_open = np.hstack((open_[touched], more >= 0))
            best = np.argsort(-all_like, axis=1, kind="stable")[:, :width]
            ids[touched] = np.take_along_axis(all_ids, best, 1)
            like[touched] = np.take_along_axis(all_like, best, 1)
            open_[touched] = np.take_along_axis(all_open, best, 1)
            turn = open_ & (np.cumsum(open_, 1) <= 4)       # the best four not followed yet
            open_ &= ~turn
            rows, at = np.nonzero(turn)
            rows, near = _pairs(rows, links[ids[rows, at]], seen)
        return ids, like, seen

    def within(self, queries: np.ndarray, least: float, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs with a cosine of ``least``, followed from hit to hit."""
        starts = np.repeat(self.entry[None], len(queries), 0)
        for level in range(len(self.links) - 1, 0, -1):
            starts = self.beam(queries, starts, level, 8)[0]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        seen = self.beam(queries, starts, 0, width, found, least)[2]
        rows, near = (np.concatenate(x) for x in zip(*found))
        # A beam can be full of hits: go on through the links of hits until none is new.
        while len(rows):
            rows, near = _pairs(rows, self.links[0][near], seen)
            close = np.einsum("id,id->i", queries[rows], self.vectors[near]) >= least
            rows, near = rows[close], near[close]
            found.append((rows, near))
        return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def exact_pairs(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, near: np.ndarray,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose cosine in double precision is ``least`` or more."""
    ok = np.empty(len(rows), bool)
    for a in range(0, len(rows), 100_000):
        part = slice(a, a + 100_000)
        ok[part] = np.einsum("id,id->i", queries[rows[part]], vectors[near[part]]) >= least
    return rows[ok], near[ok]


def _audit(queries: np.ndarray, vectors: np.ndarray, least: float, same: bool
           ) -> tuple[np.ndarray, int]:
    """Some queries, and how many links to other vectors comparing with all of them finds.

    More are drawn while they hold few links, up to a tenth of all queries.
    """
    order = np.random.default_rng(1).permutation(len(queries))[:max(AUDITED, len(queries) // 10)]
    truth = end = 0
    while end < len(order) and truth < TRUE_LINKS:
        some, end = order[end:end + AUDITED], end + AUDITED
        truth += int((queries[some] @ vectors.T >= least).sum()) - same * len(some)
    return order[:end], truth


def look_up(graph: NearGraph, queries: np.ndarray, vectors: np.ndarray, least: float, same: bool
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) within ``least``, a few hundred queries at a time.

    The beam doubles until sampled queries find 99% of what comparing them
    with every vector finds. A beam as wide as the shard is such a comparison.
    With ``same`` the queries are the vectors, and matches with themselves are
    returned but don't count in the sample.
    """
    width = BEAM
    sample, truth = _audit(queries, vectors, least, same)

    def search(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, near = graph.within(queries[some].astype("f4"), least - 1e-5, width)
        return exact_pairs(queries[some], vectors, rows, near, least)

    def links(rows: np.ndarray, near: np.ndarray) -> int:
        return int((sample[rows] != near).sum()) if same else len(rows)

    while width < len(vectors) and links(*search(sample)) < RECALL * truth:
        width *= 2
    for start in range(0, len(queries), TOGETHER):
        some = np.arange(start, min(start + TOGETHER, len(queries)))
        rows, near = search(some)
        yield rows + start, near


def _searched(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link counts and one connecting link per vector, for one pair of shards."""
    def unpack(data: bytes) -> np.ndarray:
        v = np.frombuffer(data, "f4").reshape(frame_size, -1).astype(float)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    out = []
    for row in frame.itertuples():
        ids, copies = np.frombuffer(row.ids2, "<i8"), np.frombuffer(row.copies2, "<i8")
        own = np.frombuffer(row.ids1, "<i8")
        frame_size = len(own)
        queries = unpack(row.vectors1)
        frame_size = len(ids)
        vectors = unpack(row.vectors2)
        same = row.shard1 == row.shard2
        links = np.zeros(len(own), np.int64)
        # Places of both shards, each with the first place it is connected to.
        root = np.arange(len(own) + (0 if same else len(ids)))
        graph = NearGraph(vectors, saved=row.graph)
        for a, b in look_up(graph, queries, vectors, least, same):
            if same:
                a, b = a[a != b], b[a != b]
            np.add.at(links, a, copies[b])
            a, b = root[a], root[b if same else b + len(own)]
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                a, b = root[a], root[b]
        names = own if same else np.concatenate((own, ids))
        links = np.pad(links, (0, len(names) - len(links)))
        out.append(pd.DataFrame({"id": names, "links": links, "root": names[root]})
                   .query("links > 0 or id != root"))
    return pd.concat(out)


def link_embeddings(vectors: DataFrame, least: float = 0.93, shard_rows: int = 10_000,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """(id, n_links, component) for every vector, compared within its label.

    Two vectors are linked when their cosine is ``least`` or more; no pair
    below it ever is. ``n_links`` counts the others linked to a vector and
    ``component`` is the smallest id it reaches. Vectors with a null label,
    without a direction, or with null or infinite parts are linked to nothing.
    Only vectors of equal length are compared. Equal vectors are looked up
    once. Ids must be unique; rows with a null id are left out.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<float>").alias("vector")
                          ).where("id is not null")
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = F.col("label").isNotNull() & (size > 0) & (size < float("inf")) & ~F.isnan(size)
    good = rows.where(F.coalesce(usable, F.lit(False)))
    distinct = good.groupBy("label", "vector").agg(F.min("id").alias("id"),
                                                   F.count("*").alias("copies"))
    distinct = written(distinct.withColumn("dims", F.size("vector")), "distinct-vectors")
    shards = distinct.groupBy("label", "dims").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = (distinct.join(F.broadcast(shards), ["label", "dims"])
             if shards.count() <= 100_000 else distinct.join(shards, ["label", "dims"]))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        vectors = np.stack(frame["vector"].to_numpy()).astype("f4")
        unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        return pd.DataFrame({
            "label": [str(frame["label"].iloc[0])], "dims": [len(frame["vector"].iloc[0])],
            "shard": [frame["shard"].iloc[0]], "ids": [frame["id"].to_numpy("<i8").tobytes()],
            "copies": [frame["copies"].to_numpy("<i8").tobytes()],
            "vectors": [vectors.tobytes()], "graph": [NearGraph(unit).save()]})

    packed = written(dealt.groupBy("label", "dims", "shard").applyInPandas(
        pack, "label string, dims int, shard long, ids binary, copies binary, vectors binary, graph binary"),
        "vector-shards")
    left, right = (packed.select("label", "dims", "graph", *[F.col(c).alias(f"{c}{n}") for c in
                                                    ("shard", "ids", "copies", "vectors")])
                   for n in (1, 2))
    # Each shard's graph is built once, above, and travels with the shard that is searched.
    pairs = left.drop("graph").join(right, ["label", "dims"])
    pairs = pairs.repartition("label", "dims", "shard1", "shard2")
    found = written(pairs.mapInPandas(lambda frames: (_searched(f, least) for f in frames),
                                      "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    joined = (distinct.select("label", "vector", "id", "copies").join(links, "id", "left")
              .join(roots.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    least_ids = joined.groupBy("root").agg(F.min("id").alias("component"))
    groups = joined.join(least_ids, "root").select(
        "label", "vector", "component",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(groups, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
