"""Connected components by randomized contraction.

In each iteration, every node takes the label of the neighbour (or itself) with the smallest hash, and the
edges are rewritten between the labels, until no edges remain. Each iteration removes a constant fraction of
the nodes regardless of graph shape, so even a long chain takes a logarithmic number of iterations, each on a
smaller table (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.joins import join_lookup
from ticketmill.storage.scratch import materialize, materialize_measured

# The first iterations rank by node id instead of hash. Callers mostly link nodes to the smallest nearby id,
# and the resulting star graphs then contract in a single iteration.
_ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph whose ``edges`` have the bigint columns ``node`` and ``other``.

    Returns ``node`` and ``component``, the smallest node id in its component, for every node that has an
    edge to another node.
    """
    labels = label_components(edges)
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component")), "components"
    )
    return materialize(
        join_lookup(labels, component_ids, ["label"], spread_by="node").select(
            "node", "component"
        ),
        "components",
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but return ``label``, an arbitrary representative node of the component."""
    label_history = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        labels = materialize(
            _find_min_neighbours(edges, turn=len(label_history)), "labels"
        )
        label_history.append(labels)
        partly_relabelled = _relabel(edges, "node", labels, spread_by="other")
        edges, edge_count = _materialize_edges(
            _relabel(partly_relabelled, "other", labels, spread_by="node")
        )

    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for previous_labels in reversed(label_history):
        labels = materialize(
            _relabel(previous_labels, "label", labels, spread_by="node"), "labels"
        )
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, then return the materialized edges and their count."""
    canonical_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    materialized, metrics = materialize_measured(canonical_edges.distinct(), "edges")
    return materialized, metrics["row_count"]


def _find_min_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = (
            F.col(endpoint)
            if turn < _ORDERED_PASSES
            else F.xxhash64(F.lit(turn), endpoint)
        )
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("label"))

    candidate_labels = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(rank_endpoint("node"), rank_endpoint("other")).alias("offer"),
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("offer.label", "offer.rank").alias("label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_lookup(df, labels.toDF(column, "_new"), [column], spread_by)
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
