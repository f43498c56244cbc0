"""Connected components of an undirected graph held as an edge DataFrame.

Each round gives every node the smallest label among itself and its neighbours, then lets
it take its label's label (pointer jumping), which shortens long chains quickly. Labels only
decrease and are always node ids of the same component, so the loop ends, and at the fixed
point every node holds the smallest id of its component. Each round's labels are checkpointed
to the shared checkpoint folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.session import checkpointed


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes``: one column ``id``; ``edges``: columns ``src``, ``dst``. Returns ``id``,
    ``component`` (smallest id reachable)."""
    both = checkpointed(edges.select("src", "dst")
                        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                        .distinct())
    labels = checkpointed(nodes.select("id", F.col("id").alias("label")).distinct())
    while True:
        offered = (both.join(labels.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
        step = checkpointed(labels.join(offered, "id", "left")
                            .select("id", "label", F.least("label", F.coalesce("offer", "label")).alias("new")))
        if step.where(F.col("new") < F.col("label")).isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        # Only labels still in use that can shrink further are joined: few rows, however many
        # nodes share a label.
        in_use = step.select(F.col("new").alias("id")).distinct()
        shrinking = (step.where(F.col("new") < F.col("id")).join(in_use, "id", "left_semi")
                     .select(F.col("id").alias("new"), F.col("new").alias("grand")))
        labels = checkpointed(step.join(shrinking, "new", "left")
                              .select("id", F.coalesce("grand", "new").alias("label")))
