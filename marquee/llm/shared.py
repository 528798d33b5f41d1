"""Helpers the corpus operators share: written intermediates and components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_work_dir

BROADCAST_ROWS = 500_000    # at one or two hundred bytes each


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder, and read back.

    Cuts the lineage: later steps, and re-run tasks, read one fixed copy of
    the rows instead of computing them again.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written; marked for broadcast if every task can hold its rows.

    A join with few of many texts then leaves the texts where they lie. With
    more than ``BROADCAST_ROWS`` rows Spark shuffles both sides instead.
    """
    df = written(df, purpose)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def same_text(docs: DataFrame, found: DataFrame, id_column: str, text_column: str) -> Column:
    """Whether a row of ``docs`` has the ``own_id`` and ``own_hash`` of ``found``; null ids match."""
    return ((F.xxhash64(docs[text_column]) == found["own_hash"])
            & docs[id_column].eqNullSafe(found["own_id"]))


def without(docs: DataFrame, rejected: DataFrame, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose id and ``text_hash`` are in ``rejected``."""
    rejected = small(rejected.select(F.col(id_column).alias("own_id"),
                                     F.col("text_hash").alias("own_hash")).distinct(), "rejected")
    return docs.join(rejected, same_text(docs, rejected, id_column, text_column), "left_anti")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): equal roots mean connected.

    Each round points every node at the neighbour (or itself) that comes
    first in an order, then merges each node into the one it points at. Two
    rounds in one order merge all nodes linked to a common one, however many.
    After the first two, every other round draws a new random order, which
    removes a constant share of the nodes also on long chains. Edges and
    pointers stay distributed; only whether edges are left comes to the
    driver. Null nodes and self-links are ignored.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    steps = []
    edges = written(edges, "links")
    while edges.take(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw = len(steps) // 2              # the first order is that of the nodes themselves
        order = lambda c: F.struct(F.xxhash64(F.lit(draw), F.col(c)) if draw else F.lit(0),
                                   F.col(c).alias("node"))
        first = (both.groupBy("a").agg(F.min(order("b")).alias("near"))
                 .select(F.col("a").alias("node"),
                         F.least("near", order("a"))["node"].alias("root")))
        step = written(first, "pointers")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = written(edges.join(left, "a").join(right, "b")
                        .select(F.col("x").alias("a"), F.col("y").alias("b"))
                        .where("a <> b").distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = (found.join(later, "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found
