"""Stretches of a text in which the same words come round again and again.

Equal words at equal distances are looked for on a grid: a run of period q that
goes round three times holds a pair of grid points q apart for every q, and
growing the pair to both sides gives the run. How far two places agree is found
by comparing few words, until both places belong to a difference cover, whose
suffixes alone are sorted; the rest is a minimum over the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A difference cover: every remainder of SPAN is a difference of two of its members.
SPAN = 31
COVER = (1, 5, 11, 24, 25, 27)

TIMES = 3                   # a run goes round so often at least
TOGETHER = 200_000          # words of several texts worked on at once; a longer text stands alone
PAIRS = 2_000_000           # pairs of grid points held at once
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _steps_to_cover() -> np.ndarray:
    """For two remainders, the fewest steps that take both into the cover."""
    member = np.isin(np.arange(SPAN), COVER)
    steps = np.arange(SPAN)
    held = member[(np.arange(SPAN)[:, None] + steps) % SPAN]
    return (held[:, None] & held[None]).argmax(2)


STEPS = _steps_to_cover()


class Extensions:
    """How far the codes from one place on equal those from another on.

    Comparisons end at the latest at a code that occurs once, so each text in
    ``codes`` must be followed by one.
    """

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        # What follows the last text is read, but never as equal.
        self.codes = np.concatenate((codes, np.full(SPAN, codes.max(initial=0) + 1))).astype(">u4")

    @cached_property
    def sample(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each place in the cover among their suffixes, and the minima
        over 1, 2, 4, ... neighbours in that order of how far these agree."""
        at = np.flatnonzero(np.isin(np.arange(self.size) % SPAN, COVER))
        place = np.full(self.size + SPAN, -1)
        place[at] = np.arange(len(at))
        blocks = np.ascontiguousarray(self.codes[at[:, None] + np.arange(SPAN)])
        rank = np.unique(blocks.view(f"V{4 * SPAN}").ravel(), return_inverse=True)[1]
        levels, step = [rank], SPAN
        while rank.max(initial=-1) + 1 < len(at):
            later = place[np.minimum(at + step, self.size)]
            key = rank * (len(at) + 1) + np.where(later < 0, -1, rank[later]) + 1
            rank = np.unique(key, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        order = np.argsort(rank)
        a, b = at[order[:-1]], at[order[1:]]
        agree = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            left, right = place[np.minimum(a, self.size)], place[np.minimum(b, self.size)]
            equal = (left >= 0) & (right >= 0) & (levels[level][left] == levels[level][right])
            jump = np.where(equal, SPAN << level, 0)
            a, b, agree = a + jump, b + jump, agree + jump
        rest = np.arange(SPAN)
        for start in range(0, len(a), TOGETHER):
            part = slice(start, start + TOGETHER)
            differ = (self.codes[np.minimum(a[part], self.size)[:, None] + rest]
                      != self.codes[np.minimum(b[part], self.size)[:, None] + rest])
            agree[part] += np.where(differ.any(1), differ.argmax(1), SPAN)
        minima = [agree]
        while 2 << (len(minima) - 1) <= len(agree):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        ranks = np.full(self.size + SPAN, -1)
        ranks[at] = rank
        return ranks, minima

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes agree from ``a`` and ``b`` on, for arrays of different places."""
        steps, agree = STEPS[a % SPAN, b % SPAN], np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        for step in range(SPAN):
            open_ = open_[steps[open_] > step]
            open_ = open_[self.codes[a[open_] + step] == self.codes[b[open_] + step]]
            agree[open_] += 1
        far = np.flatnonzero(agree == steps)
        if len(far):
            ranks, minima = self.sample
            x, y = ranks[a[far] + steps[far]], ranks[b[far] + steps[far]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            # A place past the end has no rank and agrees with nothing.
            inside = low >= 0
            far, low, high = far[inside], low[inside], high[inside]
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                some = level == k
                agree[far[some]] += np.minimum(minima[k][low[some]], minima[k][high[some] - (1 << k)])
        return agree


def _grid(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of the grid points of all texts, for each period a text has room for.

    Points are two periods apart: three rounds hold one of them and the
    place a period later.
    """
    most = lengths // TIMES
    starts, lengths = np.repeat(starts, most), np.repeat(lengths, most)
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    points = -(-(lengths - period) // (2 * period))
    chunk = np.cumsum(points) // PAIRS
    for first, last in zip(*(np.searchsorted(chunk, np.unique(chunk), side) for side in ("left", "right"))):
        n, q, s = (x[first:last] for x in (points, period, starts))
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(s, n) + nth * 2 * np.repeat(q, n), np.repeat(q, n)


def find_runs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period; each text ends in a code of its own."""
    forward, backward = Extensions(codes), Extensions(codes[::-1])
    found = []
    for at, period in _grid(starts, lengths):
        same = codes[at] == codes[at + period]
        at, period = at[same], period[same]
        ahead = forward.common(at, at + period)
        # Places count from the other end here; the first text has nothing before it.
        left = np.minimum(len(codes) - at, len(codes) - 1)
        behind = np.where(at > 0, backward.common(left, left - period), 0)
        length = period + ahead + behind
        whole = length >= np.maximum(least, TIMES * period)
        found.append(np.stack((at - behind, length, period))[:, whole])
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    # A run also shows up with the multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repeated_in(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its runs as rows (start, length, period), and which words stay.

    A word goes if any run holds it after the run's first round.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    size = int(lengths.sum()) + len(texts)
    inner = np.ones(size, bool)
    inner[starts + lengths] = False
    codes = np.empty(size, np.int64)
    words = np.empty(size - len(texts), object)
    words[:] = [w for t in texts for w in t]
    codes[inner] = pd.factorize(words)[0]
    codes[~inner] = size + np.arange(len(texts))
    start, length, period = find_runs(codes, starts, lengths, least)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    stay = np.cumsum(edges)[:-1] == 0
    first = np.searchsorted(start, starts)
    last = np.searchsorted(start, starts + lengths)
    for s, n, a, b in zip(starts, lengths, first, last):
        yield np.stack((start[a:b] - s, length[a:b], period[a:b]), axis=1), stay[s:s + n]


def collapse_repeats(docs: DataFrame, least: int = 24, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(id, runs, collapsed): each text's periodic runs, and the text with one round of each.

    Words lie between ASCII white space. A run is a stretch of at least
    ``least`` words that goes round three times or more and can't be extended;
    ``runs`` holds its ``start`` and ``length`` in words and its smallest
    ``period``, by start and then period. ``collapsed`` joins what stays by
    single spaces. Null and empty texts have no runs and collapse to an empty
    text; repeated rows and null ids are kept as they are. Texts are worked on
    where they lie, without a shuffle; a task holds one batch of them.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass").split()
                     for t in batch.column(1).to_pylist()]
            room = np.cumsum([len(t) + 1 for t in texts]) // TOGETHER
            start = 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(room, room[start], "right")))
                runs, kept = [], []
                for text, (found, stay) in zip(texts[start:end], repeated_in(texts[start:end], least)):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                    words = text if stay.all() else [text[i] for i in np.flatnonzero(stay)]
                    kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(runs, RUNS), pa.array(kept)],
                    [id_column, "runs", "collapsed"])
                start = end

    rows = docs.select(id_column, F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_column}` {kind}, runs array<struct<start:long,"
                                 "length:long,period:long>>, collapsed string")
