"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.common import stored


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself."""
    out = links.where("low <> high")
    around = out.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        around = around.union(out.select(F.col("low").alias("node"), F.col("high").alias("other")))
    smallest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    joined = around.join(smallest, "node")
    if both_ways:  # only larger neighbours move, smaller ones keep their own link
        moved = joined.where("other > node").select("least", F.col("other").alias("high"))
    else:
        moved = joined.select("least", F.col("other").alias("high")).union(
            smallest.select("least", F.col("node").alias("high"))
        )
    return moved.select(F.col("least").alias("low"), "high").where("low <> high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots, the root being its component's smallest node.

    ``links`` has two columns of one ordered type; self-links and repeats are
    harmless. Every round makes links to larger neighbours, then to smaller
    ones, into stars around the smallest node and writes them to the shared
    folder; rounds end when nothing changes, after about the logarithm of the
    longest chain. A node's neighbours are never gathered in one place.
    """
    low, high = links.columns
    links = stored(
        links.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high")).where("low <> high").distinct(),
        "components",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = now
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "components")
