"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.window_runs import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours to the least of them, instead of to the node.

    ``small`` looks only at a node's lesser neighbours, otherwise the greater ones move.
    """
    if not small:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a"), F.least("a", "least").alias("least"))
    moved = links.join(least, "a").where("b != least" if small else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.unionByName(least.select("a", F.col("least").alias("b"))) if small else moved).where("a != b").distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """The least node that each node can reach, for every node with a link.

    ``links`` has two columns of nodes, ``a`` and ``b``, in any order.  Each
    round pulls a node's neighbours to the least of them; the number of rounds
    grows with the logarithm of the longest path.  No task holds a component.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.agg(mark).first()
    while True:
        links = stored(_star(_star(links, small=False), small=True), "links")
        after = links.agg(mark).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            )
        before = after
