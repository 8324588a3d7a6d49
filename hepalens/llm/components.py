"""Connected components of a link table that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hepalens.llm.checkpoints import checkpointed



def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (a, b): the smallest node it can reach.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest of them, until only stars are left.  Minima are pre-aggregated and
    joined back, so a node with very many links is no task of its own.  A row with
    a null or with two equal nodes links nothing; no links give no rows.
    """
    edges = checkpointed(_pairs(links, F.greatest("a", "b"), F.least("a", "b")))
    state = _summary(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _pairs(_hung(both).where("b > a"), F.col("b"), F.col("least"))
        hung = _hung(edges)
        # ``edges`` point from a node to a smaller one; its least neighbour takes the others and the node.
        edges = checkpointed(
            _pairs(hung, F.col("b"), F.col("least")).unionByName(_pairs(hung, F.col("a"), F.col("least"))).distinct()
        )
        before, state = state, _summary(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _pairs(links: DataFrame, a, b) -> DataFrame:
    return links.select(a.alias("a"), b.alias("b")).where("a <> b").distinct()


def _hung(links: DataFrame) -> DataFrame:
    """Each link with the smallest node among ``a`` and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def _summary(links: DataFrame) -> tuple:
    """Tells two link tables apart by their count and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
