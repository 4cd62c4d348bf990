"""Iterative graph algorithms over an edge list with ``source`` and ``target`` columns.

Each iteration is materialized to shared storage, and joins are salted on high-degree nodes.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from offerlake.operators.joins import HotKeys, join_skewed
from offerlake.workspace import materialize, materialize_as_table, self_cleaning

_STEPS_PER_MERGE = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return edges.select(inline(directions), *edges.drop("source", "target").columns)


@self_cleaning
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to its ``component``, identified by an arbitrary member.

    Uses randomised contraction: every node merges into the node with the lowest hash among itself
    and its neighbours. Each iteration shrinks the graph by a constant factor on average, so even a
    long chain converges in O(log n) iterations.
    """
    mappings = []
    edges = materialize_as_table(symmetrize_edges(edges).distinct())
    for step in itertools.count():
        candidates = edges.select(
            "source", explode(array("source", "target")).alias("option")
        )
        root = min_by("option", xxhash64("option", lit(step)))
        mapping = candidates.groupBy(col("source").alias("node")).agg(
            root.alias("component")
        )
        mappings.append(materialize(mapping))
        # Relabel the source and reverse the edge; doing this twice relabels both endpoints.
        hot_keys = HotKeys.of(edges, ["source"])
        lookup = mappings[-1].toDF("source", "component")
        edges = edges.withColumn("edge", xxhash64("source", "target"))
        for _ in range(2):
            joined = hot_keys.join(edges, lookup, "inner", "edge")
            edges = joined.select("target", "component", "edge").toDF(
                "source", "target", "edge"
            )
        edges = materialize_as_table(
            edges.drop("edge").filter("source != target").distinct()
        )
        if edges.isEmpty():
            return reduce(_compose_component_maps, reversed(mappings))


def _compose_component_maps(later: DataFrame, earlier: DataFrame) -> DataFrame:
    next_mapping = later.toDF("component", "onward")
    joined = join_skewed(earlier, next_mapping, ["component"], "left", spread_by="node")
    return joined.select("node", coalesce("onward", "component").alias("component"))


@self_cleaning
def follow_chains(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``starts``, in a graph without cycles or branches.

    Uses pointer jumping: each iteration doubles the hop length, so n nodes take log n iterations.
    """
    reached = starts.toDF("source")
    while True:
        edges = materialize_as_table(edges)
        frontier = materialize_as_table(
            edges.join(reached, "source", "left_semi").select("target")
        )
        if frontier.isEmpty():
            return reached.toDF("node")
        reached = reached.union(frontier)
        first_hop = edges.toDF("source", "via")
        second_hop = edges.toDF("via", "target")
        edges = join_skewed(
            first_hop, second_hop, ["via"], "inner", spread_by="source"
        ).drop("via")


@self_cleaning
def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score``, ``weight_in`` and ``weight_out`` of each ``node``.

    Edges must have a ``weight``. Dangling nodes (no outgoing edges) redistribute their score
    uniformly across all nodes, so scores always sum to one.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("end", "node"), "weight"
    )
    is_incoming = col("end")
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum(col("weight") * is_incoming).alias("weight_in"),
            F.sum(col("weight") * (1 - is_incoming)).alias("weight_out"),
        )
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    hot_keys = HotKeys.of(edges, ["source"])
    source_nodes = nodes.withColumnRenamed("node", "source")
    transitions = hot_keys.join(edges, source_nodes, "inner", "target").select(
        "source", "target", (col("weight") / col("weight_out")).alias("share")
    )
    # Zero-weight self-loops keep nodes without incoming edges in every aggregation.
    transitions = materialize(transitions.union(nodes.select("node", "node", lit(0.0))))

    scores = source_nodes.select("source", lit(uniform_prob).alias("score"))
    for _ in range(iterations):
        contributions = materialize_as_table(
            hot_keys.join(transitions, scores, "inner", "target")
            .groupBy("target")
            .agg(F.sum(col("score") * col("share") * damping).alias("received"))
        )
        residual_mass = 1 - (contributions.agg(F.sum("received")).first()[0] or 0)
        scores = contributions.select(
            "target", col("received") + residual_mass * uniform_prob
        )
        scores = scores.toDF("source", "score")
    return nodes.join(scores.withColumnRenamed("source", "node"), "node")


@self_cleaning
def spread_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels, returning each ``node`` with its ``label`` and the ``step`` that set it.

    ``seeds`` are labelled at step 0. At each step, every unlabelled node with labelled neighbours
    takes the label with the highest total ``weight``, ignoring edge direction. Ties go to the
    smallest label. Only the frontier is expanded, as earlier nodes have no unlabelled neighbours.
    """
    undirected = materialize(symmetrize_edges(edges))
    hot_keys = HotKeys.of(undirected, ["source"])
    nodes = undirected.select(col("source").alias("node")).distinct()
    frontier = materialize(
        seeds.join(nodes, "node", "left_semi").withColumn("step", lit(0))
    )
    labelled = frontier
    for step in itertools.count(1):
        votes = (
            hot_keys.join(
                undirected,
                frontier.withColumnRenamed("node", "source"),
                "inner",
                "target",
            )
            .groupBy(col("target").alias("node"), "label")
            .agg(F.sum("weight").alias("weight"))
        )
        frontier = materialize_as_table(
            votes.groupBy("node")
            .agg(min_by("label", struct(-col("weight"), "label")).alias("label"))
            .join(labelled, "node", "left_anti")
            .withColumn("step", lit(step))
        )
        if frontier.isEmpty():
            return nodes.join(labelled, "node", "left")
        labelled = labelled.unionByName(frontier)
        if step % _STEPS_PER_MERGE == 0:
            labelled = materialize(labelled.repartition("node"))
