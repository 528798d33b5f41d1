"""Benchmark questions inside documents, also with other numbers or names.

Texts are cut into words, and numbers, names and units become typed slots.
Windows of such templates are joined by hash, and so are windows of the words
themselves in lower case, which find copies in other capitals and lists of
values. Where enough windows of a question lie together in a document, the
slot fillers are compared: a question asked again with other values swaps
each value for one other, throughout.

Few documents hold any window of a question. They are found first, by parts
of windows at every few words, so that the others need no window for each word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import same_text, small, written

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "foot", "yard", "yards", "mile",
         "miles", "mg", "g", "kg", "gram", "grams", "pound", "pounds", "ounce", "ounces", "ml",
         "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds",
         "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
         "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent")

# One slot in so many may hold a value that doesn't fit the others, such as a typing error.
SLIP_SHARE = 5

# Words of the shortest item that is also found with other values.
SHORT_TEMPLATE = 5

# Windows held in memory by every task, at about 100 bytes each.
BROADCAST_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text; a number with separators, such as 1,000.5, is one word."""
    joined = F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "")
    return F.filter(F.split(joined, GAP), lambda w: w != "")


def template(word: Column) -> Column:
    """The slot a word fills, or the word itself in lower case."""
    first, lower = F.substring(word, 1, 1), F.lower(word)
    # Most words begin with a to z, and need no look at their capitals; ":" follows "9", "{" follows "z".
    return (F.when((word >= "0") & (word < ":"), "<number>")
            .when(((word < "a") | (word >= "{")) & (F.lower(first) != first), "<name>")
            .when(lower.isin(*UNITS), "<unit>").otherwise(lower))


def _begins(slots: Column) -> Column:
    """The places where slots begin; a run of names, or of numbers, is one slot."""
    def goes_on(slot: Column, at: Column) -> Column:
        return slot.isin("<name>", "<number>") & F.coalesce(F.get(slots, at - 1) == slot, F.lit(False))
    return F.array_compact(F.transform(slots, lambda s, at: F.when(~goes_on(s, at), at)))


def _with_slots(texts: DataFrame, words: str, slots: str, begins: str) -> DataFrame:
    texts = texts.withColumn(slots, F.transform(words, template))
    return texts.withColumn(begins, _begins(F.col(slots)))


def _fillers(words: Column, begins: Column) -> Column:
    """The words of each slot, as one string."""
    return F.transform(begins, lambda at, n: F.array_join(F.slice(
        words, at + 1, F.coalesce(F.get(begins, n + 1), F.size(words)) - at), " "))


def _with_codes(texts: DataFrame, *keep: str) -> DataFrame:
    """``plain`` has a number for each of ``words``, ``codes`` one for each slot; ``begins`` says where."""
    return _with_slots(texts, "words", "slots", "begins").select(
        *keep, "begins", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("plain"),
        F.transform("begins", lambda at: F.xxhash64(F.get("slots", at))).alias("codes"))


def _hash(codes: str, at: Column, size: int) -> Column:
    """One number for the ``size`` words, or slots, from ``at`` on."""
    return F.xxhash64(F.lit(codes == "codes"), *[F.get(codes, at + i) for i in range(size)])


def _step(size: int) -> int:
    """How far apart parts of windows are looked for; each part is ``size`` - step + 1 long.

    Any window then holds exactly one of a text's parts as a whole.
    """
    return max(1, (size + 1) // 3)


def _windows(texts: DataFrame, plain_sizes: list[int], slot_sizes: list[int], *keep: str,
             parts: bool = False) -> DataFrame:
    """A row (hash, at, slot, size) for each window of these sizes in ``words``.

    ``at`` is the window's first word. ``slot`` is its first slot, and null for
    windows of the words themselves. With ``parts``, each row also has the
    hashes of all parts by which a text with this window may be found.
    """
    def windows(codes: str, size: int) -> Column:
        slots, step = codes == "codes", _step(size)
        whole = F.slice(codes, 1, F.greatest(F.size(codes) - (size - 1), F.lit(0)))
        return F.transform(whole, lambda _, n: F.struct(
            _hash(codes, n, size).alias("hash"),
            (F.get("begins", n) if slots else n).alias("at"),
            (n if slots else F.lit(None).cast("int")).alias("slot"), F.lit(size).alias("size"),
            *([F.array(*[_hash(codes, n + i, size - step + 1) for i in range(step)]).alias("parts")]
              if parts else [])))
    every = [windows("plain", n) for n in plain_sizes] + [windows("codes", n) for n in slot_sizes]
    return _with_codes(texts, *keep).select(*keep, F.inline(F.concat(*every)))


def _parts(texts: DataFrame, plain_sizes: list[int], slot_sizes: list[int], *keep: str) -> DataFrame:
    """A row (part) for the hash of each part that decides whether a text may hold a window."""
    def parts(codes: str, size: int, step: int) -> Column:
        last = F.greatest(F.size(codes) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda at: _hash(codes, at, size))
    shapes = {(codes, n - _step(n) + 1, _step(n))
              for codes, sizes in (("plain", plain_sizes), ("codes", slot_sizes)) for n in sizes}
    return _with_codes(texts, *keep).select(
        *keep, F.explode(F.concat(*[parts(*shape) for shape in sorted(shapes)])).alias("part"))


def may_hold(docs: DataFrame, parts: DataFrame, plain_sizes: list[int], slot_sizes: list[int]) -> DataFrame:
    """The rows of ``docs`` (id, text, text_hash) with any of ``parts``: all with a window, and few others."""
    seen = docs.select("id", "text_hash", words(F.col("text")).alias("words"))
    keys = small(_parts(seen, plain_sizes, slot_sizes, "id", "text_hash").join(parts, "part", "left_semi")
                 .select(F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash")).distinct(),
                 "texts-with-parts")
    return docs.join(keys, same_text(docs, keys, "id", "text"), "left_semi")


def find_benchmark_items(docs: DataFrame, items: DataFrame, window: int = 8,
                         min_share: float = 0.5, id_column: str = "doc_id",
                         text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """Documents that hold at least ``min_share`` of a benchmark item's words.

    Returns (id, text_hash, item, start, share, changed): the word where the
    item would begin, the share of its words that lie in matching windows,
    and how many of its slots are filled otherwise, 0 for a plain copy. Windows
    match by their words in any capitals, or by their slots if at least
    ``window`` / 2 of their words are no slots. Extra or missing words may
    shift the windows by up to half the item's length from one to the next.
    A document can hold several items, or one item at several places; each
    place is a row.

    Items shorter than ``window`` words match as a whole, by their words or, from
    ``SHORT_TEMPLATE`` words on, by their slots if two fifths are no slots. Null
    and empty texts hold nothing. Rows equal in id and text count as one
    document; repeated items are found once each. Other columns are ignored.
    """
    items = written(items.select(F.col(item_column).alias("item"),
                                 words(F.col(item_text_column)).alias("words"))
                    .distinct().where(F.size("words") > 0)
                    .withColumn("n", F.monotonically_increasing_id()), "items")
    length = F.size("words")
    items = written(_with_slots(items, "words", "slots", "begins")
                    .withColumn("plain_size", F.least(length, F.lit(window)))
                    .withColumn("slot_size", F.when(length >= SHORT_TEMPLATE, F.least(
                        F.size("begins"), F.lit(window)))), "item-slots")
    plain_sizes, slot_sizes = ([r[0] for r in items.select(c).distinct().dropna().collect()]
                               for c in ("plain_size", "slot_size"))     # ``window`` rows at most
    if not plain_sizes:
        plain_sizes = [window]
    end = F.when(F.col("slot").isNull(), F.col("at") + F.col("size")).otherwise(
        F.coalesce(F.get("begins", F.col("slot") + F.col("size")), length))
    held = F.transform(F.slice("begins", F.col("slot") + 1, F.col("size")), lambda at: F.get("slots", at))
    plain = F.size(F.filter(held, lambda s: ~s.startswith("<")))
    least_plain = F.when(length >= window, F.lit(window / 2)).otherwise(F.greatest(F.lit(2), length * 0.4))
    known = (_windows(items.select("n", "words"), plain_sizes, slot_sizes, "n", parts=True).join(items, "n")
             .where(F.when(F.col("slot").isNull(), F.col("size") == F.col("plain_size"))
                    .otherwise((F.col("size") == F.col("slot_size")) & (plain >= least_plain)))
             .select("hash", "n", length.alias("length"), F.col("at").alias("place"),
                     end.alias("end"), F.col("slot").alias("asked"), "size", "parts"))
    known = written(known, "item-windows")
    parts = written(known.select(F.explode("parts").alias("part")).distinct(), "item-parts")
    known = known.drop("parts")
    known, parts = (F.broadcast(x) if x.count() <= BROADCAST_WINDOWS else x for x in (known, parts))

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash")).where("text is not null")
    seen = may_hold(docs, parts, plain_sizes, slot_sizes).select(
        "id", "text_hash", words(F.col("text")).alias("words"))
    found = (_windows(seen, plain_sizes, slot_sizes, "id", "text_hash").drop("size")
             .join(known, "hash")
             .groupBy("id", "text_hash", "n", "length", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.collect_set(F.struct("place", "end", "size", "asked", F.col("slot").alias("told")))
                  .alias("hits"))
             .groupBy("id", "text_hash", "n", "length")
             .agg(F.array_sort(F.collect_list(F.struct("start", "hits"))).alias("lines")))
    # Starts near each other are one place, where words were added or left out.
    apart = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.coalesce(
        (F.get("lines", i)["start"] - F.get("lines", i - 1)["start"]) * 2 > F.col("length"), F.lit(True)))
    found = found.withColumn("apart", apart)
    found = found.select("id", "text_hash", "n", "length", F.explode(F.transform(
        "apart", lambda i, k: F.slice("lines", i + 1, F.coalesce(
            F.get("apart", k + 1), F.size("lines")) - i))).alias("lines"))
    # The start with the most windows comes first, and says what fills a slot.
    found = found.select("id", "text_hash", "n", "length", F.array_sort(F.transform(
        "lines", lambda x: F.struct((-F.size(x["hits"])).alias("few"), x["start"].alias("start"),
                                    x["hits"].alias("hits")))).alias("lines"))
    hits = F.flatten(F.col("lines")["hits"])
    covered = F.array_distinct(F.flatten(F.transform(
        hits, lambda h: F.sequence(h["place"], h["end"] - 1))))
    found = written(found.select("id", "text_hash", "n", F.get("lines", F.lit(0))["start"].alias("start"),
                                 (F.size(covered) / F.col("length")).alias("share"),
                                 F.filter(hits, lambda h: h["asked"].isNotNull()).alias("hits"))
                    .where(F.col("share") >= min_share), "item-places")

    # Slot values come from the texts themselves, read again for these documents alone.
    keys = small(found.select(F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash"))
                 .distinct(), "texts-with-items")
    told = docs.join(keys, same_text(docs, keys, "id", "text")).select("own_id", "own_hash", "text")
    rows = (found.join(told, (found.text_hash == told.own_hash) & found.id.eqNullSafe(told.own_id))
            .select("id", "text_hash", "n", "start", "share", "hits", words(F.col("text")).alias("told_words")))
    rows = _with_slots(rows, "told_words", "told_slots", "told_begins").join(
        items.select("n", "item", "words", "begins"), "n")
    rows = rows.select("id", "text_hash", "item", "start", "share", "hits",
                       F.transform("hits", lambda h: h["asked"]).alias("places"),
                       F.struct(_fillers(F.col("words"), F.col("begins")).alias("asked"),
                                _fillers(F.col("told_words"), F.col("told_begins")).alias("told"))
                       .alias("fillers"))
    first = F.filter("hits", lambda h, i: F.array_position("places", h["asked"]) == i + 1)
    # An array of one binds the fillers, which would else be worked out again for every slot.
    filled = F.array_distinct(F.flatten(F.flatten(F.transform(F.array("fillers"), lambda by: F.transform(
        first, lambda h: F.transform(F.sequence(F.lit(0), h["size"] - 1), lambda i: F.struct(
            (h["asked"] + i).alias("place"), F.get(by["asked"], h["asked"] + i).alias("asked"),
            F.get(by["told"], h["told"] + i).alias("told"))))))))
    slots = F.filter(filled, lambda s: template(s["asked"]).startswith("<"))
    rows = rows.withColumn("slots", slots).withColumn("pairs", F.array_distinct(F.transform(
        "slots", lambda s: F.struct(s["asked"].alias("asked"), s["told"].alias("told")))))
    values = [F.size(F.array_distinct(F.col("pairs")[side])) for side in ("asked", "told")]
    slips = F.size("pairs") - F.least(*values)
    changed = F.size(F.filter("slots", lambda s: s["asked"] != s["told"]))
    return (rows.where(slips * SLIP_SHARE <= F.size("slots"))
            .select(F.col("id").alias(id_column), "text_hash", "item", "start", "share",
                    changed.alias("changed")).distinct())
