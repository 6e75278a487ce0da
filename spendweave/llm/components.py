"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.plans.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of `links` (a, b) can reach.

    Every node points at its smallest neighbour, pointers are followed to their
    roots, and links between roots go into the next round. Each round at least
    halves the roots of a component, so a long chain takes few rounds. Nodes
    without links do not occur in the result; rows with a null end are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("node"))
                              .agg(F.least(F.min("b"), F.first("a")).alias("component")), "parents")
        parents = _to_roots(parents)
        labels = parents if labels is None else materialize(_follow(labels, parents), "labels")
        a = parents.select(F.col("node").alias("a"), F.col("component").alias("root_a"))
        b = parents.select(F.col("node").alias("b"), F.col("component").alias("root_b"))
        links = materialize(links.join(a, "a").join(b, "b").where("root_a <> root_b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
                            .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _follow(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Labels replaced by the labels' own parents."""
    up = parents.select(F.col("node").alias("component"), F.col("component").alias("up"))
    return (labels.join(up, "component", "left")
            .select("node", F.coalesce("up", "component").alias("component")))


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow pointers until every node points at a root, doubling the reach each time."""
    while True:
        up = parents.select(F.col("node").alias("component"), F.col("component").alias("up"))
        if parents.join(up, "component").where("up <> component").isEmpty():
            return parents
        parents = materialize(_follow(parents, parents), "parents")
