"""URL filtering with pattern rules found through their rarest word.

A rule is a regular expression plus the words any matching URL must
contain. The rule is filed under whichever of those words the URLs use
least. A URL looks up its own words, and only the rules filed there are
run against it, so thousands of rules cost little more than one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in ``host + path``, the host in lower case.

    ``words`` are complete runs of a-z and 0-9 (A-Z count as a-z) that every
    matching URL holds. Among matching rules the highest ``rank`` wins, then
    the first in the list.
    """
    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains, and paths that start with ``path``."""
    whole = re.findall(WORD, host.lower())
    tail = re.findall(WORD, path.lower())
    if not path.endswith("/"):
        tail = tail[:-1]            # the last word may go on in the URL
    return UrlRule(host + path, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(dict.fromkeys(whole + tail)), 1_000 + len(host + path))


#: Junk pages by URL alone. Each needs the words listed with it.
JUNK_RULES = (
    *(UrlRule(f"junk:{w}", "block", rf"(?i)(?:\A|[^a-z0-9]){w}(?:[^a-z0-9]|\Z)", (w,))
      for w in ("spam", "casino", "porn", "xxx", "pills", "viagra", "escort", "betting",
                "torrent", "warez", "doorway", "clickbait")),
    UrlRule("junk:login", "block", r"(?i)/(?:wp-)?login(?:[./]|\Z)", ("login",)),
    UrlRule("junk:cart", "block", r"(?i)/cart(?:[./]|\Z)", ("cart",)),
)


def lower_ascii(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict): the winning rule of every URL.

    Without a matching rule, ``rule`` is null and the verdict is ``default``.
    A null URL, one without ``://`` and one with an empty host have no words
    to match. Repeated rows are judged one by one. The rules are held by
    every task, so their list should fit in memory; how often URLs use each
    rule's words is counted over all rows first.
    """
    host, path = host_and_path(F.col("url"))
    parts = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
             .select("id", host.alias("host"), path.alias("path")))
    if not all(rule.words for rule in rules):
        raise ValueError("every rule needs a word that its URLs contain")
    wanted = sorted({w for rule in rules for w in rule.words})
    words = F.array_distinct(F.split(lower_ascii(F.concat("host", "path")), "[^a-z0-9]+"))
    uses = dict(parts.select(F.explode(words).alias("word")).where(F.col("word").isin(wanted))
                .groupBy("word").count().collect())       # a row per rule word at most
    index: dict[str, list[tuple[int, int, re.Pattern]]] = {}
    for n, rule in enumerate(rules):
        rarest = min(rule.words, key=lambda w: (uses.get(w, 0), w))
        index.setdefault(rarest, []).append((-rule.rank, n, re.compile(rule.pattern)))

    @F.pandas_udf("int")
    def winner(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        found = []
        for text in hosts + paths:
            words = {w.lower() for w in re.findall("[A-Za-z0-9]+", text)}
            near = sorted((r for w in words for r in index.get(w, ())), key=lambda r: r[:2])
            found.append(next((n for _, n, pattern in near if pattern.search(text)), -1))
        return pd.Series(found, dtype="int32")

    names = F.array(*[F.lit(rule.name) for rule in rules])
    verdicts = F.array(*[F.lit(rule.verdict) for rule in rules])
    return (parts.withColumn("n", winner("host", "path"))
            .select(F.col("id").alias(id_column), "host", "path",
                    F.when(F.col("n") >= 0, F.get(names, F.col("n"))).alias("rule"),
                    F.when(F.col("n") >= 0, F.get(verdicts, F.col("n")))
                    .otherwise(F.lit(default)).alias("verdict")))
