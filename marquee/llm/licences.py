"""Licence notices in documents, by an exact set-similarity join.

A text block (a line, or a line with the words after it, as notices are often
wrapped) matches a notice when it holds at least a given share of the notice's
distinct words. Words are ranked by how many blocks of the
whole corpus hold them. A block that reaches the share must hold one of the
notice's rarest words, so only those words are joined on; the number of
shared words still possible after that word then rules out most of the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written

# Words are runs of letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Word sequences that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
           "cc by": "cc-by", "mit license": "mit"}

# Sentences by which texts state their licence: the label each stands for, the words
# in a row that tell it from the sentences of other licences, and the sentence.
NOTICES = (
    ("gpl", "gnu general public license",
     "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "gnu general public license",
     "This program is free software: you can redistribute it and/or modify it under "
     "the terms of the GNU General Public License"),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0."),
    ("mit", "mit license", "Released under the MIT License."),
    ("mit", "this software and associated documentation files",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of "
     "this software and associated documentation files"),
    ("cc-by", "creative commons attribution 4",
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0."),
    ("bsd", "source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "with or without fee",
     "Permission to use, copy, modify, and/or distribute this software for any purpose "
     "with or without fee is hereby granted"),
    ("rights-reserved", "all rights reserved", "Copyright. All rights reserved."),
)


def words_of(text: str) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def lower_ascii(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _word_array(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(text), GAP), lambda w: w != "")


def phrase_places(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, places): where phrases stand, as an array of (at, label).

    ``at`` counts words from 0. Only texts that hold a phrase with some gap
    between its words are cut into words. One row per input row; a null text
    counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    likely = "(?i)" + "|".join(GAP.join(map(re.escape, p.split())) for p in phrases)

    def places(words: Column) -> Column:
        def labels(word: Column, at: Column) -> Column:
            found = []
            for phrase, label in phrases.items():
                first, *rest = phrase.split()
                here = word == first
                for n, other in enumerate(rest, 1):
                    here = here & F.coalesce(F.get(words, at + n) == other, F.lit(False))
                found.append(F.when(here, F.struct(at.alias("at"), F.lit(label).alias("label"))))
            return F.array_compact(F.array(*found))
        return F.flatten(F.transform(words, labels))

    none = F.array().cast("array<struct<at:int,label:string>>")
    return docs.select(F.col(id_column).alias("id"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(likely), places(_word_array(text))).otherwise(none)
                       .alias("places"))


def matching_blocks(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES,
                    threshold: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, row, block, label, score) for every block that holds enough of a notice.

    Blocks are single lines, and lines with as many words after them as the
    longest notice has. The latter count only where no line of theirs matches
    the notice by itself, and may overlap. ``score`` is the share of the
    notice's distinct words that the block holds, at least ``threshold``. Licences
    word their notices alike, so the block must also hold the notice's own words
    in a row. ``block`` is its first line, from 0. Null and empty texts match nothing;
    repeated rows give repeated results.
    """
    sets = [(label, sorted(set(words_of(text)))) for label, _, text in notices]
    marks = list(dict.fromkeys(mark for _, mark, _ in notices))
    known = sorted({w for _, words in sets for w in words})
    needs = [math.ceil(threshold * len(words) - 1e-9) for _, words in sets]
    longest = max(len(words_of(text)) for _, _, text in notices)

    def held(words: Column) -> Column:
        # Words outside all notices can't count toward any; drop them at once.
        return F.array_intersect(words, F.array(*map(F.lit, known)))

    def enough(words: Column) -> Column:
        return reduce(or_, [F.size(F.array_intersect(words, F.array(*map(F.lit, notice)))) >= need
                            for (_, notice), need in zip(sets, needs)])

    # A text without enough of a notice's words has no block with enough of them.
    texts = (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.col(text_column).alias("text"))
             .where(F.exists(F.array(held(F.split(lower_ascii(F.col("text")), GAP))), enough)))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, n: F.transform(
        _word_array(line), lambda w: F.struct(n.alias("line"), w.alias("word")))),
        lambda line: F.size(line) > 0)
    texts = written(texts.select("id", "row", lines.alias("lines")), "licence-texts")

    def marked(words: Column) -> Column:
        text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.filter(F.array(*map(F.lit, marks)), lambda m: F.contains(text, F.concat(F.lit(" "), m, F.lit(" "))))

    def blocks_at(line: Column, n: Column) -> Column:
        after = F.slice(F.flatten(F.slice("lines", n + 2, longest)), 1, longest)
        return F.array(*[F.struct(F.get(words, F.lit(0))["line"].alias("block"),
                                  F.element_at(words, -1)["line"].alias("last"),
                                  held(words["word"]).alias("held"), marked(words["word"]).alias("marks"))
                         for words in (line, F.concat(line, after))])
    blocks = texts.select("id", "row", F.inline(F.array_distinct(F.flatten(
        F.transform("lines", blocks_at)))))
    blocks = written(blocks.where((F.size("held") >= min(needs)) & (F.size("marks") > 0)), "licence-blocks")
    uses = dict(blocks.select(F.explode("held").alias("word")).groupBy("word").count()
                .collect())                             # a row per word of the notices
    order = sorted(known, key=lambda w: (uses.get(w, 0), w))
    rank = {w: n for n, w in enumerate(order)}
    prefixes = []
    for n, ((label, words), need) in enumerate(zip(sets, needs)):
        ranked = sorted(words, key=rank.get)
        for at, word in enumerate(ranked[: len(words) - need + 1]):
            prefixes.append((word, n, label, notices[n][1], ranked, at, need))
    spark = docs.sparkSession
    prefix = F.broadcast(spark.createDataFrame(          # a few rows per notice
        prefixes, "word string, notice int, label string, mark string, words array<string>, at int, need int"))
    ranks = F.create_map(*[F.lit(x) for w in order for x in (w, rank[w])])
    ranked = F.array_sort(F.transform("held", lambda w: F.struct(
        F.element_at(ranks, w).alias("rank"), w.alias("word"))))
    by_rank = F.transform(ranked, lambda x: x["word"]).alias("held")
    found = (blocks.select("id", "row", "block", "last", "marks", by_rank)
             .select("*", F.posexplode("held").alias("place", "word"))
             .join(prefix, "word")
             .where((F.size("held") >= F.col("need")) & F.array_contains("marks", F.col("mark")))
              .where(F.least("at", "place") + F.least(F.size("words") - F.col("at"),
                                                     F.size("held") - F.col("place"))
                    >= F.col("need"))
             .withColumn("score", F.size(F.array_intersect("held", "words")) / F.size("words"))
             .where(F.size(F.array_intersect("held", "words")) >= F.col("need")))
    found = written(found.select("id", "row", "block", "last", "notice", "label", "score"),
                    "licence-matches")
    lines = found.where("block = last").select(F.col("row").alias("own"), F.col("block").alias("line"),
                                               F.col("notice").alias("same"))
    inside = ((F.col("row") == F.col("own")) & (F.col("notice") == F.col("same"))
              & F.col("line").between(F.col("block"), F.col("last")))
    wrapped = found.where("block < last").join(lines, inside, "left_anti")
    return (found.where("block = last").unionByName(wrapped).groupBy("row", "block", "label")
            .agg(F.first("id").alias("id"), F.max("score").alias("score"))
            .select(F.col("id").alias(id_column), "row", "block", "label", "score"))
