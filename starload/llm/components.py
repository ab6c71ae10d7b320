"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Columns `node` and `root`, the smallest node reachable, for each node of the pairs (a, b).

    Every round each node takes the smallest root among its neighbours' and then that root's own
    root, so a path shortens by half a round. Each round reads checkpointed tables only.
    """
    both = saved(
        edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null").distinct()
    )
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")))
    while True:
        near = (
            both.join(roots, both.b == roots.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("old"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = saved(lower.join(above, "next").select("node", F.least("next", "top").alias("root"), "old"))
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots
