"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.stage import stored


def connected(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to one row per node that has an edge: node, component (the smallest node there).

    Each round, a node takes the smallest label among its neighbours and then the label of that label, so
    chains shorten by half. Rounds end when no label changes; each is stored, not held in memory."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(step.join(jump, "next", "left").select(
            "node", F.least("next", F.coalesce("further", "next")).alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if moved.filter("component <> old").isEmpty():
            return labels


def extended(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component), as from ``connected``, after more ``links`` (a, b) between nodes or new ones.

    Links are first carried over to the groups, so those inside one group cost nothing further."""
    group = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
    merged = connected(links.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))
    further = merged.select(F.col("node").alias("component"), F.col("component").alias("further"))
    grown = groups.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
    return stored(grown.unionByName(merged.join(groups, "node", "left_anti")), "groups")
