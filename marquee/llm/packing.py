"""Fixed-length training sequences by harmonic packing.

A sequence has room for k pieces of up to capacity / k tokens. Pieces are
sorted into such classes by length, and each worker fills the sequences of
each class with k pieces on its own. Documents are cut so that most pieces
are just short of a class's limit, which leaves little padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written

PIECES = ("id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, part int")
FIELDS = [field.split()[0] for field in PIECES.split(", ")]
FAN_IN = 16                 # workers whose unfinished sequences are put together at a time
CACHED_WORDS = 200_000      # kept by a worker process, also while it works on other stages
TEXTS = 256                 # texts unpacked at a time

# The vocabulary spells bytes as characters: those without a visible one follow from 256.
BYTE_LETTERS = dict(zip((*range(33), *range(127, 161), 173), range(256, 324)))
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"       # of Latin-1, in lower case
# What the tokenizer takes apart first: words, English endings, digits and runs of signs.
PIECE = re.compile(f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{DIGITS}]|"
                   f"[^\t-\r \x85\xa0{LETTERS}{DIGITS}\u0100-\U0010ffff]+")


class WordIds(dict):
    """Token ids of words, as little-endian bytes, worked out once each.

    A word is a match of ``PIECE`` or any text without blanks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = word.lower()
        if PIECE.fullmatch(plain):
            if not plain.isascii() or not plain.isprintable():
                plain = plain.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.model.tokenize(plain)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """The words known so far to this worker process, kept from task to task."""
    return WordIds(path)


def token_bytes(text: str | None, words: WordIds, end: int) -> bytes:
    """A document's ids and the end id, four bytes each.

    The tokenizer drops white space and never joins text across it, so a
    text's ids are those of its words in turn. Latin-1 texts are cut further,
    which leaves fewer different words. Special tokens start with ``<|``.
    """
    text = text or ""
    if "<|" in text or len(text.encode("latin-1", "ignore")) < len(text):
        parts = text.replace("\n", " ").split(" ")
    else:
        parts = PIECE.findall(text.lower())
    return b"".join(map(words.__getitem__, parts)) + end.to_bytes(4, "little")


def cut(tokens: int, capacity: int, slack: int) -> Iterator[int]:
    """Lengths that add up to ``tokens`` and fill sequences but for ``slack``.

    A length stays whole if equal ones would fill a sequence that well. Else
    its head is cut to the next class's limit, or a little below it where
    only a crumb would be left.
    """
    while tokens > capacity:
        yield capacity
        tokens -= capacity
    while tokens:
        if capacity % tokens <= slack:
            yield tokens
            return
        k = capacity // tokens + 1
        head = min(capacity // k, tokens - slack // k)
        yield head
        tokens -= head


class Sequences:
    """Sequences being filled by one worker, one per class at a time."""

    def __init__(self, capacity: int, level: int, worker: int):
        self.capacity, self.open = capacity, {}
        self.next = (level << 56) | (worker << 32)

    def place(self, pieces: list[list]) -> list[list]:
        """``pieces`` with a sequence and the offsets in it."""
        offset = 0
        for piece in pieces:
            piece[5:7] = self.next, offset
            offset += piece[2]
        self.next += 1
        return pieces

    def add(self, piece: list) -> list[list]:
        """The placed pieces of a class's sequence if this one completes it, else none."""
        k = self.capacity // piece[2]
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        return self.place(self.open.pop(k)) if len(waiting) == k else []

    def rest(self) -> list[list]:
        return [piece for pieces in self.open.values() for piece in pieces]

    def mixed(self) -> list[list]:
        """The rest, longest first, each put into the first sequence with room."""
        room, bins = np.full(0, 0), []
        for piece in sorted(self.rest(), key=lambda p: (-p[2], p[0] or 0, p[1])):
            fits = np.flatnonzero(room >= piece[2])
            if not len(fits):
                room, fits = np.append(room, self.capacity), [len(bins)]
                bins.append([])
            bins[fits[0]].append(piece)
            room[fits[0]] -= piece[2]
        return [piece for pieces in bins for piece in self.place(pieces)]


def _batch(rows: list[list]) -> pa.RecordBatch:
    """Pieces as Arrow columns."""
    columns = zip(*rows) if rows else [()] * len(FIELDS)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if n == "part" else pa.int64()) for n, c in zip(FIELDS, columns)],
        FIELDS)


def _frame(rows: list[list]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=FIELDS, dtype=object)
    return frame.astype({n: "Int64" for n in FIELDS[:-1]} | {"part": "Int32"})


def _merger(capacity: int, level: int, last: bool):
    """Fills sequences from what up to 16 workers left; the last one completes all."""
    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        group = int(frame["part"].iloc[0]) // FAN_IN
        filling = Sequences(capacity, level, group)
        ordered = frame.sort_values(["part", "id", "start", "ids_crc32"]).astype(object)
        rows = []
        for piece in ordered.where(ordered.notna(), None).values.tolist():
            rows += filling.add([*piece[:7], group])
        return _frame(rows + (filling.mixed() if last else filling.rest()))
    return merge


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096,
                   end: int = 2, slack: int = 64, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity``.

    ``tokenizer`` is the path of a lower-casing word tokenizer's file, by
    default word_bpe_49k.json in the folder TOKENIZER_DIR names. Returns a row
    per piece: the id, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    Each document gets the ``end`` id, so null and empty texts are one token.
    Ids are carried along only, and may be null or repeated. Sequences that
    workers could not complete, fewer than one per class and worker, are
    put together from 16 workers at a time. The last few thousand pieces
    are packed into whatever sequence has room.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, part = word_ids(path), TaskContext.get().partitionId()
        filling = Sequences(capacity, 0, part)
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(first, TEXTS).columns)):
                    data = memoryview(token_bytes(text, words, end))
                    start, total = 0, len(data) // 4
                    for n in cut(total, capacity, slack):
                        crc = crc32(data[4 * start:4 * (start + n)])
                        rows += filling.add([doc, start, n, crc, total, None, None, part])
                        start += n
                yield _batch(rows)
        yield _batch(filling.rest())

    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    packed = written(texts.mapInArrow(pack, PIECES), "packed-pieces")
    done, left = packed.where("sequence_id is not null"), packed.where("sequence_id is null")
    workers, level = left.agg(F.max("part")).first()[0] or 0, 1
    while True:
        workers //= FAN_IN
        last = workers == 0
        groups = left.groupBy(F.floor(F.col("part") / FAN_IN))
        merged = written(groups.applyInPandas(_merger(capacity, level, last), PIECES),
                         "merged-pieces")
        done = done.unionByName(merged.where("sequence_id is not null"))
        if last:
            return done.drop("part").withColumnRenamed("id", id_column)
        left, level = merged.where("sequence_id is null"), level + 1
