"""Text scores from a byte model by context-tree weighting, beside a word baseline.

A byte is eight yes-or-no decisions. Each decision has a count of its
outcomes after the last 0, 1, ... up to ``DEPTH`` bytes, which give one
Krichevsky-Trofimov estimate per context length. Context-tree weighting
mixes them by how well each context length explains the learned texts.

Every context counts, however rare. Their tree is worked out in parts that
share the last two bytes, and gives each run of bytes its log-probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import written

DEPTH = 5                   # bytes of context
HELD_WORDS = 250_000        # the most frequent words, in every task's memory; others are joined
HELD_GRAMS = 2_000_000      # the most frequent runs of bytes, likewise; 16 bytes each
PART = 100_000              # runs of bytes worked out at a time, or all after the same two
MOST_COUNTED = 2_000_000    # counters a task holds before it hands them on
END = "\n"                  # the end of a text, as a word; no word holds a line break


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def padded(texts: list[bytes]) -> np.ndarray:
    """All texts in a row, each after ``DEPTH`` zero bytes; the first zero after it is its end."""
    gap = bytes(DEPTH)
    return np.frombuffer(gap + gap.join(texts) + gap, np.uint8)


def counted_places(texts: list[bytes]) -> np.ndarray:
    """Places in ``padded(texts)`` that hold a text's bytes or its end."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = DEPTH + np.concatenate(([0], np.cumsum(sizes - 1 + DEPTH)[:-1]))
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) \
        + np.arange(sizes.sum())


def byte_grams(texts: list[bytes]) -> np.ndarray:
    """Each byte and end of the texts as a number: the bytes before it, latest first, then itself."""
    data = padded(texts)
    grams = data[DEPTH:].astype(np.int64)
    for d in range(1, DEPTH + 1):
        grams |= data[DEPTH - d:-d].astype(np.int64) << 8 * (DEPTH + 1 - d)
    return grams[counted_places(texts) - DEPTH]


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all parts (gram, n), sorted, and the sum of n for each."""
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


class HeldGrams:
    """The log-probabilities of grams, in a hash table.

    Every byte of every text is looked up, for which searching a sorted array takes ten times as long.
    """

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.bits = len(grams).bit_length() + 1         # at most half full
        first, n = self._first(grams), np.arange(len(grams))
        order = np.argsort(first, kind="stable")
        # Each gram takes its first place, or the next one after those of the grams before it.
        at = np.maximum.accumulate(first[order] - n) + n
        size = max(1 << self.bits, at.max(initial=0) + 1) + 1       # the last place stays free
        self.grams, self.logs = np.full(size, -1), np.zeros(size)
        self.grams[at], self.logs[at] = grams[order], logs[order]

    def _first(self, grams: np.ndarray) -> np.ndarray:
        mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each gram is missing, and its log-probability, or 0."""
        at = self._first(grams)
        held = self.grams[at]
        left = np.flatnonzero((held != grams) & (held >= 0))
        while len(left):
            at[left] += 1
            held = self.grams[at[left]]
            left = left[(held != grams[left]) & (held >= 0)]
        return self.grams[at] != grams, self.logs[at]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 6, brought back to x."""
    y = x + 6
    r = 1 / (y * y)         # errors add up over contexts, so that a few more terms are needed
    series = ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi)
              + (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the 255 decisions of a byte went to 0 and to 1, by node."""
    sums = np.zeros((len(counts), 512))
    sums[:, 256:] = counts
    for i in range(255, 0, -1):
        sums[:, i] = sums[:, 2 * i] + sums[:, 2 * i + 1]
    return sums[:, 0:512:2][:, :256], sums[:, 1:512:2][:, :256]


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
            - np.log(np.pi))


def _next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


class ByteModel:
    """The mixed predictions of short contexts.

    ``levels[d]`` has the contexts of d bytes as sorted numbers, their most
    recent byte lowest, and how often each byte followed. ``longer`` is the
    log-probability that still longer contexts give the decisions after each
    of the last level; without it, there are none.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], longer: np.ndarray | None = None):
        parents = [np.zeros(0, int)]
        for d in range(1, len(levels)):
            parents.append(np.searchsorted(levels[d - 1][0], levels[d][0] & ((1 << 8 * (d - 1)) - 1)))
        # Upward: a node's own estimate against those of its longer contexts, where contexts
        # that are no nodes count as one.
        stop, rest, below = [None] * len(levels), [None] * len(levels), None
        for d in range(len(levels) - 1, -1, -1):
            counts = levels[d][1]
            others = counts.astype(float)
            product = np.zeros((len(counts), 256))
            if below is not None:
                np.subtract.at(others, parents[d + 1], levels[d + 1][1])
                np.add.at(product, parents[d + 1], below)
            elif longer is not None:
                others, product = np.zeros_like(others), longer
            own = _log_block(*_decisions(counts))
            product = product + _log_block(*_decisions(others))
            below = np.logaddexp(own, product) - np.log(2)
            stop[d] = np.exp(own - np.log(2) - below)
            rest[d] = _next_one(*_decisions(others))
        # Downward: the mix of all context lengths on the way to each node.
        logs, mixed, left = [], np.zeros((1, 256)), np.ones((1, 256))
        byte = np.arange(256)
        for d, (codes, counts) in enumerate(levels):
            if d:
                mixed, left = mixed[parents[d]], left[parents[d]]
            mixed = mixed + left * stop[d] * _next_one(*_decisions(counts))
            left = left * (1 - stop[d])
            one = mixed + left * rest[d]
            logs.append(np.zeros((len(codes), 256)))
            for bit in range(8):
                chance = one[:, (256 | byte) >> (8 - bit)]
                logs[d] += np.log10(np.where(byte >> (7 - bit) & 1, chance, 1 - chance))
        self.logs = np.concatenate(logs)            # of each byte, if no longer context is known
        self.mixed, self.left = mixed, left         # chance of a 1 so far, and the weight to give


class Branches:
    """The contexts of two and more bytes that occur in ``grams``, with one entry per decision.

    ``grams`` must hold all that share their last two context bytes with one of them.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        byte, bit = grams & 255, np.arange(8)[:, None]
        self.bits = byte >> (7 - bit) & 1
        keys = (grams >> 8 << 8 | (256 | byte) >> (8 - bit)).ravel()
        zeros, ones = (n * (1.0 - self.bits)).ravel(), (n * 1.0 * self.bits).ravel()
        self.steps, below = [], None
        for d in range(DEPTH, 1, -1):
            keys, place = np.unique(keys & (-1 << 8 * (DEPTH + 1 - d)) | keys & 255, return_inverse=True)
            zeros, ones = np.bincount(place, zeros), np.bincount(place, ones)
            own = _log_block(zeros, ones)
            if below is None:
                below, stop = own, np.ones(len(own))
            else:
                below = np.logaddexp(own, np.bincount(place, below)) - np.log(2)
                stop = np.exp(own - np.log(2) - below)
            self.steps.append((place, stop, _next_one(zeros, ones)))
        # The last byte and the decision, as one number.
        self.last = keys >> 8 * DEPTH << 8 | keys & 255
        self.zeros, self.ones, self.below = zeros, ones, below

    def logs(self, top: ByteModel) -> np.ndarray:
        """The log10 probability of each gram's byte after its context."""
        mixed, left = top.mixed.ravel()[self.last], top.left.ravel()[self.last]
        for place, stop, one in reversed(self.steps):
            mixed, left = (mixed + left * stop * one)[place], (left * (1 - stop))[place]
        chance = mixed.reshape(self.bits.shape)
        return np.log10(np.where(self.bits, chance, 1 - chance)).sum(0)


def _batches(frames: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The frames in parts of about ``size`` characters, whole texts each."""
    for frame in frames:
        part = frame["text"].str.len().fillna(0).cumsum() // size
        for _, rows in frame.groupby(part):
            yield rows


def count_corpus(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, n) and (gram, n) of texts to ``learn``; grams of other texts are listed with n = 0."""
    def rows(n: np.ndarray, word: list | None = None, gram: np.ndarray | None = None
             ) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(n), pa.binary()) if word is None else pa.array(word, pa.binary()),
             pa.nulls(len(n), pa.int64()) if gram is None else pa.array(gram), pa.array(n)],
            ["word", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        grams: list[tuple[np.ndarray, np.ndarray]] = []
        for part in _batches(batch.to_pandas() for batch in batches):
            for learn, own in part.groupby("learn"):
                texts = [text_bytes(t) for t in own["text"]]
                if learn:
                    for text in texts:
                        words.update(text.split())
                    words[END.encode()] += len(texts)
                new, counts = np.unique(byte_grams(texts), return_counts=True)
                grams.append((new, counts * int(learn)))
            if len(words) > MOST_COUNTED:
                yield rows(np.fromiter(words.values(), np.int64), word=list(words))
                words.clear()
            # Summing costs a sort of all counters, and is put off until half as many again are held.
            if sum(len(p[0]) for p in grams) > MOST_COUNTED * 1.5:
                grams = [summed(grams)]
                if len(grams[0][0]) > MOST_COUNTED:
                    yield rows(grams[0][1], gram=grams[0][0])
                    grams = []
        yield rows(np.fromiter(words.values(), np.int64), word=list(words))
        if grams:
            found, n = summed(grams)
            yield rows(n, gram=found)

    counted = written(docs.select("text", "learn").mapInArrow(count, "word binary, gram long, n long"),
                      "corpus-counts")
    words = (counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    grams = (counted.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")))
    return written(words, "word-counts"), written(grams, "byte-counts")


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The words (word, n) counted at least so often that no more than ``most`` are left."""
    step = F.floor(F.log2("n") * 8)
    sizes = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"))
    held, least = 0, float("inf")
    for row in sizes.orderBy(F.desc("step")).collect():     # 8 rows for each doubling of n
        held += row.words
        if held > most:
            break
        least = row.step
    return words.where(step >= least)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (gram, n) rows in parts that keep the same last two bytes together."""
    grams, n = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        grams, n = (np.concatenate((old, new.to_numpy())) for old, new in zip((grams, n), batch.columns))
        whole = np.searchsorted(grams, grams[-1] >> 32 << 32) if len(grams) else 0
        if whole >= PART:
            yield grams[:whole], n[:whole]
            grams, n = grams[whole:], n[whole:]
    if len(grams):
        yield grams, n


def train(grams: DataFrame) -> DataFrame:
    """(gram, n, log): the log10 probability of each gram's byte after its context."""
    dealt = grams.select("gram", "n").repartition(F.shiftright("gram", 32)).sortWithinPartitions("gram")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = Branches(*part)
            last, place = np.unique(found.last, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(last), *(pa.array(np.bincount(place, x))
                                   for x in (found.zeros, found.ones, found.below))],
                ["last", "zeros", "ones", "below"])

    ends = (dealt.mapInArrow(sums, "last long, zeros double, ones double, below double")
            .groupBy("last").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
            .toArrow())                                             # 65,536 rows at most
    table = np.zeros((3, 256 * 256))
    table[:, ends.column("last").to_numpy()] = [ends.column(c).to_numpy() for c in ("zeros", "ones", "below")]
    zeros, ones, below = table.reshape(3, 256, 256)
    counts = np.stack((zeros[:, 128:], ones[:, 128:]), 2).reshape(256, 256)     # by the last decision
    top = ByteModel([(np.zeros(1, int), counts.sum(0)[None]), (np.arange(256), counts)], below)

    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, part), pa.array(Branches(*part).logs(top))],
                                             ["gram", "n", "log"])

    return written(dealt.mapInArrow(logs, "gram long, n long, log double"), "byte-logs")


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id",
                text_column: str = "text", held_words: int = HELD_WORDS,
                held_grams: int = HELD_GRAMS) -> DataFrame:
    """Log10 probabilities of every text under both models.

    Only rows where ``learn`` is true are learned from; all are scored, with
    A-Z in lower case. Returns the id, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in learning), ``train_tokens``, ``base_score``
    (word counts with 0.1 added to each) and ``score`` (the byte model, for
    the text and its end). ``bits_per_byte`` is the latter as code length.

    Null texts count as empty, and an empty text as its end alone. Repeated
    rows are scored one by one. Without rows to learn from, all words are
    unknown and all bytes equally likely.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    words, grams = count_corpus(rows)
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    below = np.log10(total + 0.1 * (distinct + 1))
    common = frequent_words(words, held_words).toArrow().to_pandas()
    context = docs.sparkSession.sparkContext
    held = context.broadcast({bytes(w): float(p) for w, p in zip(
        common["word"], np.log10(common["n"].to_numpy(float) + 0.1) - below)})
    logs_of = train(grams)
    frequent = frequent_words(logs_of.where("n > 0"), held_grams).select("gram", "log").toArrow()
    known = context.broadcast(HeldGrams(*(frequent.column(c).to_numpy() for c in ("gram", "log"))))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs, byte_logs = held.value, known.value
        for part in _batches(frames, 1_000_000):
            texts = [text_bytes(t) for t in part["text"]]
            out = {"tokens": [], "known": [], "base": [], "rare": []}
            for text in texts:
                tokens = [*text.split(), END.encode()]
                found = [p for p in map(logs.get, tokens) if p is not None]
                out["tokens"].append(len(tokens))
                out["known"].append(len(found))
                out["base"].append(sum(found))
                out["rare"].append([] if len(found) == len(tokens)
                                   else [t for t in tokens if t not in logs])
            grams = byte_grams(texts)
            joined, gram_logs = byte_logs.find(grams)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            starts = np.cumsum(sizes + 1) - sizes - 1
            cuts = np.cumsum(np.add.reduceat(joined, starts, dtype=np.int64))[:-1]
            yield pd.DataFrame({"row": part["row"].to_numpy(), "id": part["id"].to_numpy(), **out,
                                "grams": np.split(grams[joined], cuts), "bytes": sizes,
                                "score": np.add.reduceat(gram_logs, starts)})

    kind = rows.schema["id"].dataType.simpleString()
    scored = written(rows.select(F.monotonically_increasing_id().alias("row"), "id", "text")
                     .mapInPandas(score, f"row long, id {kind}, tokens long, known long, base double, "
                                         "rare array<binary>, grams array<long>, bytes long, "
                                         "score double"),
                     "text-scores")
    # Rare words have few rows each, so that joining them to their counts has no hot keys.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(
                F.log10(F.coalesce("n", F.lit(0)) + 0.1) - F.lit(float(below))).alias("rest")))
    tails = (scored.select("row", F.explode("grams").alias("gram")).join(logs_of, "gram")
             .groupBy("row").agg(F.sum("log").alias("tail")))
    zero = F.lit(0)
    scored = (scored.drop("rare", "grams").join(rare, "row", "left").join(tails, "row", "left")
              .withColumn("score", F.col("score") + F.coalesce("tail", zero)))
    return scored.select(
        F.col("id").alias(id_column), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", zero)).alias("base_score"), "score",
        (F.col("score") * float(-np.log2(10)) / (F.col("bytes") + 1)).alias("bits_per_byte"))
