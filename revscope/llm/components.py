"""Connected components of a link table, by repeated star contraction.

Every round hangs the neighbours of a node on the smallest node it knows, first
among larger and then among smaller neighbours, until nothing changes.  Links
shrink to one per node.  A node with very many links is reduced to its smallest
neighbour map-side, and the join back is one that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.sources.tables import run_dir, stage


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among it and them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger else both.filter("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("root"))
    joined = sides.join(least, "a")
    hung = joined.filter("b > a") if larger else joined
    moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.filter("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(digest)


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every linked non-root node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; repeated,
    reversed and self links are harmless.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stage(ordered.filter("a <> b").distinct(), run_dir(spark, "components"))
    before, now = None, _state(current)
    while now != before:
        current = stage(_hang(_hang(current, True), False), run_dir(spark, "components"))
        before, now = now, _state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
