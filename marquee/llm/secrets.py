"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Other strings are judged by two Markov
models of characters, one of random strings and one of ordinary words and
identifiers: a string is reported when the first explains it much better.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import same_text, small, written

# Each known form: its name, pattern, and the least length of the group given.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
RANDOM = "random"
LEAST = 16                  # characters of a string that the models judge
STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
ORDER = {kind: n for n, kind in enumerate([*(form[0] for form in FORMS), RANDOM])}

CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
CODES = {c: n for n, c in enumerate(CHARACTERS)}
SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every known form, by start and then kind."""
    found = []
    for kind, pattern, group, least in FORMS:
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], ORDER[s[0]]))


def known_values(text: str) -> list[str]:
    """The secret parts of the known forms, where they use common key characters only."""
    values = [m[group] for _, pattern, group, least in FORMS for m in pattern.finditer(text)
              if len(m[group]) >= least]
    return [v for v in values if CODES.keys() >= set(v)]


def other_strings(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, str]]:
    """What the spans leave of long unbroken strings, each part as (start, string)."""
    found = []
    for m in STRING.finditer(text):
        at = m.start()
        for _, a, b in spans:
            if a < m.end() and b > at:
                found.append((at, text[at:max(a, at)]))
                at = b
        found.append((at, text[at:m.end()]))
    return [(at, part) for at, part in found if len(part) >= LEAST]


def pair_counts(strings: Iterator[str]) -> np.ndarray:
    """How often each character follows each other one; row 0 is a string's start."""
    counts = np.zeros((len(CHARACTERS) + 1, len(CHARACTERS)))
    for s in strings:
        codes = [CODES[c] for c in s]
        np.add.at(counts, ([0, *(c + 1 for c in codes[:-1])], codes), 1)
    return counts


def random_samples(n: int = 2_000, seed: int = 1) -> list[str]:
    """Strings drawn evenly from the alphabets that keys and tokens are written in."""
    draw = random.Random(seed)
    alphabets = (CHARACTERS[:62], CHARACTERS[:64], string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + string.digits, "0123456789abcdef")
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=32)) for i in range(n)]


class StringModel:
    """The mean log-likelihood ratio per character, random against ordinary."""

    def __init__(self, random_counts: np.ndarray, ordinary_counts: np.ndarray):
        def logs(counts):
            # Pairs not seen lean on how common the character is by itself.
            single = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(CHARACTERS))
            return np.log((counts + 5 * single) / (counts.sum(1, keepdims=True) + 5))
        self.ratio = logs(random_counts) - logs(ordinary_counts)

    def score(self, s: str) -> float:
        codes = [CODES[c] for c in s]
        return float(self.ratio[[0, *(c + 1 for c in codes[:-1])], codes].mean())


def is_ordinary(s: str) -> bool:
    """A sure sample of ordinary text: words, names_with_marks, or a plain number."""
    parts = re.split(r"[+/_=-]+", s)
    return all(re.fullmatch(r"[0-9]*|[A-Z]?[a-z]*|[A-Z]*", p) for p in parts)


def train(strings: DataFrame) -> StringModel:
    """Fit both models to ``strings`` (text, secret), counted over all rows.

    Of those that aren't secret, only surely ordinary ones count. Random
    strings drawn from the usual alphabets are added to the secret ones, so
    that forms missing from the samples are known as well.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {True: Counter(), False: Counter()}
        for frame in frames:
            for secret, rows in frame.groupby("secret"):
                cells = pair_counts(s for s in rows["text"] if secret or is_ordinary(s))
                sums[secret].update({int(i): float(cells.flat[i])
                                     for i in np.flatnonzero(cells)})
        rows = [(secret, cell, n) for secret, cells in sums.items() for cell, n in cells.items()]
        yield pd.DataFrame(rows, columns=["secret", "cell", "n"])

    counts = {True: pair_counts(random_samples()), False: np.zeros((68, 67))}
    rows = (strings.mapInPandas(count, "secret boolean, cell int, n double")
            .groupBy("secret", "cell").agg(F.sum("n").alias("n")))
    for secret, cell, n in rows.collect():              # 2 * 68 * 67 rows at most
        counts[secret].flat[cell] += n
    return StringModel(counts[True], counts[False])


def find_secrets(docs: DataFrame, threshold: float = 0.5, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, text_hash, spans): all secrets of each row, by start and then kind.

    ``start`` and ``end`` count code points. Kinds are those of the known
    forms and ``random`` for strings that only the models find. The models
    learn from the strings of the corpus itself: known forms are samples of
    secrets, plain words and numbers of ordinary strings. Null and empty
    texts have no spans, and repeated rows are each reported.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text").fillna("")
            spans = [known_spans(t) for t in texts]
            yield frame.assign(
                spans=[[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans],
                known=[known_values(t) if row else [] for t, row in zip(texts, spans)],
                others=[[{"start": a, "text": s} for a, s in other_strings(t, row)]
                        for t, row in zip(texts, spans)])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                       F.col(text_column).alias("text"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    scanned = written(rows.mapInPandas(scan, (
        f"id {types['id']}, text_hash long, spans {SPANS}, known array<string>, "
        "others array<struct<start:int,text:string>>")), "scanned-texts")

    model = train(scanned.select(F.explode("known").alias("text"), F.lit(True).alias("secret"))
                  .unionByName(scanned.select(F.explode("others.text").alias("text"),
                                              F.lit(False).alias("secret"))))

    @F.pandas_udf(SPANS)
    def judge(others: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": RANDOM, "start": s["start"], "end": s["start"] + len(s["text"])}
                           for s in row if model.score(s["text"]) > threshold] for row in others])

    # Spark repeats other functions in a filter on their result, in a second process per task.
    judged = judge.asNondeterministic()

    order = F.create_map(*[F.lit(x) for item in ORDER.items() for x in item])
    merged = F.array_sort(F.transform(F.concat("spans", "found"), lambda s: F.struct(
        s["start"].alias("start"), F.element_at(order, s["kind"]).alias("order"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    some = F.when(F.size("others") > 0, judged("others")).otherwise(F.array().cast(SPANS))
    return (scanned.withColumn("found", some)
            .select(F.col("id").alias(id_column), "text_hash",
                    F.transform(merged, lambda s: F.struct(
                        s["kind"].alias("kind"), s["start"].alias("start"),
                        s["end"].alias("end"))).alias("spans")))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", id_column: str = "doc_id",
                   text_column: str = "text", **options) -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; spans that overlap become one.

    Every row stays, repeated ones and those with null ids as well; null and
    empty texts are unchanged.
    """
    found = find_secrets(docs, id_column=id_column, text_column=text_column, **options)
    gaps = F.aggregate("spans", F.array().cast("array<struct<start:int,end:int>>"), lambda done, s: (
        F.when(F.get(done, F.size(done) - 1)["end"] > s["start"],
               F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                   F.get(done, F.size(done) - 1)["start"].alias("start"),
                   F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"),
                                                   s["end"].alias("end")))))))
    found = small(found.where(F.size("spans") > 0).dropDuplicates([id_column, "text_hash"])
                  .select(F.col(id_column).alias("own_id"), F.col("text_hash").alias("own_hash"),
                          F.reverse(gaps).alias("__gaps")), "texts-with-secrets")
    cleared = F.aggregate("__gaps", F.col(text_column), lambda text, s: F.overlay(
        text, F.lit(mark), s["start"] + 1, s["end"] - s["start"]))
    return (docs.join(found, same_text(docs, found, id_column, text_column), "left")
            .withColumn(text_column, F.when(F.col("__gaps").isNull(), F.col(text_column))
                        .otherwise(cleared)).select(*docs.columns))
