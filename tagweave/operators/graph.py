"""Connected components of an edge table, by iterative minimum-label propagation.

Each round, every node takes the smallest component label among itself and
its neighbours, then jumps to its label's label (pointer jumping), which
shortens chains quickly.  Rounds are joins and aggregations keyed by node;
the label table is checkpointed to the cluster's checkpoint folder every
round, so the lineage stays short and a lost executor recomputes one round.
The loop runs until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node of the node's component.

    Nodes may be any orderable type (structs compare field by field).  Only
    nodes with at least one edge appear.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .union(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .distinct())
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("c")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "a"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.min("c").alias("c_in")))
        merged = (labels.join(spread, "node", "left")
                  .select("node", F.least("c", F.coalesce("c_in", "c")).alias("c")))
        jumped = (merged.alias("m").join(merged.alias("p"), F.col("m.c") == F.col("p.node"), "left")
                  .select(F.col("m.node").alias("node"),
                          F.least(F.col("m.c"), F.coalesce(F.col("p.c"), F.col("m.c"))).alias("c")))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("c", "old"), "node").where(F.col("c") != F.col("old")).limit(1)
        if changed.count() == 0:
            return jumped.withColumnRenamed("c", "component")
        labels = jumped
