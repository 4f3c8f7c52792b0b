"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editcorpus.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node.

    Each pass first ties the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, so that a chain of length n is a star
    after about log n passes.  A node with very many links costs no task more
    than its share: minima are pre-aggregated and joined back.  Passes are
    checkpointed.  Rows with a null end and self links are ignored; nodes
    without any other link are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        tied = _with_smallest(large)
        edges = (
            tied.select("u", F.col("m").alias("v"))
            .union(tied.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Adds ``m``, the smallest of ``u`` and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, "u")


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())
