"""Toxicity scores from the labelled texts most like a document.

Texts become TF-IDF vectors over all words that separate the labels better than
chance, however rare; clear ones weigh more. The labelled examples nearest by
cosine vote on a document, near ones more. An inverted index finds exactly those
examples: each word lists its examples in blocks, with the block's largest
weight. These bound the cosines of a whole block, so that blocks without a near
example are never looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written

WORDS = re.compile(r"[^\W\d_]+")
BLOCK = 64                  # examples per block of the index
BY_CHANCE = 3.84            # a log-likelihood ratio that one word in twenty reaches by chance


def word_counts(text: str | None) -> Counter:
    return Counter(WORDS.findall((text or "").lower()))


def clearness(ones: np.ndarray, zeros: np.ndarray, all_ones: int, all_zeros: int) -> np.ndarray:
    """How clearly each word separates the labels: the log-likelihood ratio of its examples.

    A word held by as large a share of one label's examples as of the other's has 0.
    """
    held, share = ones + zeros, all_ones / (all_ones + all_zeros)
    parts = [np.where(n > 0, n * np.log(np.maximum(n, 1) / (held * p)), 0)
             for n, p in ((ones, share), (zeros, 1 - share))]
    return np.maximum(2 * (parts[0] + parts[1]), 0)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, in a row."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled vectors as lists by word and block, with exact nearest-neighbour votes.

    Made from ``counts[i]`` times the word ``words[i]`` in the example
    ``owners[i]``, where owners never fall, each example's label, and each
    word's value.
    """

    def __init__(self, owners: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 labels: np.ndarray, values: np.ndarray, nearest: int):
        self.values, self.nearest = values, nearest
        self.texts = np.searchsorted(owners, np.arange(len(labels) + 1)), words, counts
        self.held = np.bincount(words, minlength=len(values))
        weights = (1 + np.log(counts)) * values[words]
        used = weights > 0
        owners, words, weights = owners[used], words[used], weights[used]
        weights = weights / np.sqrt(np.bincount(owners, weights**2, len(labels)))[owners]
        # Examples led by the same word lie together, so that blocks have tight bounds.
        leader = np.full(len(labels), -1)
        rising = np.argsort(weights, kind="stable")
        leader[owners[rising]] = words[rising]
        self.order = np.argsort(leader, kind="stable")
        place = np.empty(len(labels), np.int32)
        place[self.order] = np.arange(len(labels))
        self.labels = labels[self.order].astype(float)
        by_word = np.lexsort((place[owners], words))
        self.places, self.weights = place[owners][by_word], weights[by_word]
        # A list is what one word has in one block.
        blocks = -(-len(labels) // BLOCK)
        key = words[by_word].astype(np.int64) * blocks + self.places // BLOCK
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        self.starts = np.append(starts, len(key))
        self.blocks = key[starts] % blocks
        self.largest = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.lists = np.searchsorted(key[starts] // blocks, np.arange(len(values) + 1))

    def vector(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a text's words, of unit length together; all 0 if none has a value."""
        weights = (1 + np.log(counts)) * self.values[words]
        return weights / (np.linalg.norm(weights) or 1)

    def neighbours(self, words: np.ndarray, weights: np.ndarray, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a word; equal ones by place."""
        lists = _ranges(self.lists[words], self.lists[words + 1])
        weights = np.repeat(weights, self.lists[words + 1] - self.lists[words])
        blocks = self.blocks[lists]
        bounds = np.bincount(blocks, weights * self.largest[lists], -(-len(self.labels) // BLOCK))

        def cosines(chosen: np.ndarray) -> np.ndarray:
            used = chosen[blocks]
            starts, ends = self.starts[lists[used]], self.starts[lists[used] + 1]
            at = _ranges(starts, ends)
            parts = np.repeat(weights[used], ends - starts) * self.weights[at]
            return np.round(np.bincount(self.places[at], parts, len(self.labels)), 9)

        def least_of(found: np.ndarray) -> float:
            near = found[found > 0]
            return np.partition(near, -k)[-k] if len(near) > k else 0

        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:-(-k // BLOCK) + 2]] = True
        found = cosines(first)
        least = least_of(found)
        more = ~first & (bounds + 1e-8 >= least)
        if more.any():
            found += cosines(more)
            least = least_of(found)
        at = np.flatnonzero((found >= least) & (found > 0))
        best = at[np.argsort(-found[at], kind="stable")[:k]]
        return best, found[best]

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """The share of label 1 among the neighbours, by nearness.

        Average examples at a cosine of 0 stand in for those that are missing.
        """
        weights = 1 / (1.02 - np.minimum(cosines, 1))
        missing = (self.nearest - len(at)) / 1.02
        return float((weights @ self.labels[at] + missing * self.labels.mean())
                     / (weights.sum() + missing))

    def vote_without(self, example: int) -> float:
        """The vote on an example by the others, as if its text were new to the index."""
        starts, words, counts = self.texts
        own = np.arange(starts[example], starts[example + 1])
        own = own[self.held[words[own]] > 1]
        words, counts = words[own], counts[own]
        at, cosines = self.neighbours(words, self.vector(words, counts), self.nearest + 1)
        others = self.order[at] != example
        return self.vote(at[others][:self.nearest], cosines[others][:self.nearest])


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From which vote on which share of the examples has label 1; the shares never fall."""
    steps: list[list[float]] = []                           # vote, sum of labels, examples
    for n in np.argsort(votes, kind="stable"):
        steps.append([votes[n], labels[n], 1])
        while len(steps) > 1 and steps[-2][1] / steps[-2][2] >= steps[-1][1] / steps[-1][2]:
            _, ones, count = steps.pop()
            steps[-1] = [steps[-1][0], steps[-1][1] + ones, steps[-1][2] + count]
    starts, ones, counts = np.array(steps).T
    return starts, (ones + 0.5) / (counts + 1)


def _texts_with(docs: DataFrame, numbers) -> np.ndarray:
    """How many texts of ``docs`` hold each word of the broadcast ``numbers``."""
    size = len(numbers.value)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, np.int64)
        for frame in frames:
            for text in frame["text"]:
                found = map(numbers.value.get, set(WORDS.findall((text or "").lower())))
                held[[n for n in found if n is not None]] += 1
        word = np.flatnonzero(held)
        yield pd.DataFrame({"word": word, "n": held[word]})

    sums = (docs.select("text").mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    held = np.zeros(size)
    held[sums["word"].to_numpy()] = sums["n"].to_numpy()
    return held


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000,
                   nearest: int = 15, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """(id, text_hash, score, evidence): how likely each text is toxic, from 0 to 1.

    ``labels`` (id, 0 or 1) names the examples. At most ``max_examples`` of
    them, chosen by a hash of the id, make up the index; how many texts hold a word is counted over all of ``docs``. ``evidence`` lists
    the voting examples' ids, labels and cosines. Scores depend on the text
    alone.

    Null and empty texts, and others without a telling word, have no
    evidence and score like an undecided vote. Labels that are null, not 0 or
    1, or without a document are left out; an id labelled both ways counts as
    1. Without examples of both labels the score is the label's share, or 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                       F.col(text_column).alias("text"))
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id")
              .agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    sample = written(sample, "toxicity-labels")

    @F.pandas_udf("struct<words:array<string>,counts:array<int>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counts = [word_counts(t) for t in texts]
        return pd.DataFrame({"words": [list(c) for c in counts],
                             "counts": [list(c.values()) for c in counts]})

    examples = (rows.join(F.broadcast(sample), "id").dropDuplicates(["id", "text_hash"])
                .select("id", "text_hash", "label", counted("text").alias("c"))
                .select("id", "text_hash", "label", "c.words", "c.counts"))
    known = (written(examples, "toxicity-examples")
             .orderBy(F.xxhash64("id"), "id", "text_hash").limit(max_examples).toArrow())
    ids, truth = known["id"].to_pylist(), known["label"].to_numpy()
    evidence = f"array<struct<id:{rows.schema['id'].dataType.simpleString()},label:int,cosine:double>>"
    if len(set(truth)) < 2:
        return rows.select(F.col("id").alias(id_column), "text_hash",
                           F.lit(float(max(truth, default=0))).alias("score"),
                           F.array().cast(evidence).alias("evidence"))

    flat = pc.list_flatten(known["words"]).combine_chunks().dictionary_encode()
    words, counts = flat.indices.to_numpy(), pc.list_flatten(known["counts"]).to_numpy()
    owners = np.repeat(np.arange(len(truth)), pc.list_value_length(known["words"]).to_numpy())
    ones = np.bincount(words, truth[owners], len(flat.dictionary))
    clear = clearness(ones, np.bincount(words, minlength=len(ones)) - ones,
                      truth.sum(), (1 - truth).sum())
    telling = clear >= BY_CHANCE
    used = telling[words]
    owners, words, counts = owners[used], (np.cumsum(telling) - 1)[words[used]], counts[used]
    context = docs.sparkSession.sparkContext
    numbers = context.broadcast(
        {w: n for n, w in enumerate(flat.dictionary.filter(telling).to_pylist())})
    values = clear[telling] * np.log((1 + rows.count()) / (1 + _texts_with(rows, numbers)))
    index = context.broadcast(ExampleIndex(owners, words, counts, truth, values, nearest))

    def numbered(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found = {numbers.value[w]: n for w, n in word_counts(text).items() if w in numbers.value}
        return np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), float, len(found))

    @F.pandas_udf("double")
    def vote(examples: pd.Series) -> pd.Series:
        return examples.map(index.value.vote_without)

    votes = (docs.sparkSession.range(len(truth)).select("id", vote("id").alias("vote"))
             .orderBy("id").toArrow()["vote"].to_numpy())
    starts, shares = rising_shares(votes, truth)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores, voters = [], []
            for text in frame.pop("text"):
                words, counts = numbered(text)
                at, cosines = index.value.neighbours(words, index.value.vector(words, counts), nearest)
                step = np.searchsorted(starts, index.value.vote(at, cosines), "right") - 1
                scores.append(shares[max(0, step)])
                voters.append([{"id": ids[n], "label": int(truth[n]), "cosine": c}
                               for n, c in zip(index.value.order[at].tolist(), cosines.tolist())])
            yield frame.assign(score=scores, evidence=voters)

    return rows.mapInPandas(score, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, "
                                   f"score double, evidence {evidence}").withColumnRenamed("id", id_column)
