"""Connected components of a membership graph, as iterated DataFrame joins.

Nodes (actors) are linked when they share a group (a film).  Rather than
materialising every pair of co-members, which grows with the square of a
cast, the graph is kept as its membership edges (node, group): a label is
the smallest node id known in a component, and each round

1. takes per group the smallest label of its members,
2. gives every node the smallest label of its groups (or keeps its own),
3. jumps pointers: a node takes the label of its label's node,

until no label changes.  Step 3 halves chain lengths, so the number of rounds
grows with the logarithm of the component diameter rather than the diameter.
Labels are checkpointed every round, keeping lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """``node, component``: the smallest node id reachable through shared groups."""
    edges = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    labels = edges.select("n").distinct().select("n", F.col("n").alias("label")).checkpoint()
    while True:
        group_min = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        via_groups = edges.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("gl"))
        stepped = (labels.join(via_groups, "n", "left")
                   .select("n", F.least("label", F.coalesce("gl", "label")).alias("label")))
        parent = stepped.select(F.col("n").alias("label"), F.col("label").alias("pl"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("n", F.least("label", F.coalesce("pl", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "n")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
