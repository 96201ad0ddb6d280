"""Connected components: Spark joins for a full graph, in-memory union-find within a task."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from cabinpulse.llm.workspace import Workspace
from cabinpulse.operators.joins import salted_join


def label_components(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the node's component, and ``is_leader``.

    ``nodes`` has a unique ``node`` and a ``first_id``, which may be null or duplicated. ``edges``
    has the endpoints ``a`` and ``b``. Each component has exactly one leader, a node whose
    ``first_id`` is the component id.
    """
    with_roots = nodes.join(_contract_to_stars(edges, workspace), "node", "left")
    with_roots = workspace.store(
        with_roots.withColumn("parent", coalesce("parent", "node"))
    )
    leader_sort_key = struct(col("first_id").isNull(), "first_id", "digest", "node")
    leaders = workspace.store(
        with_roots.groupBy("parent")
        .agg(F.min(leader_sort_key).alias("leader"), count("*").alias("n_nodes"))
        .where("n_nodes > 1")
        .selectExpr("parent", "leader.node AS leader", "leader.first_id AS leader_id")
    )
    return salted_join(with_roots, leaders, ["parent"], "left").selectExpr(
        *nodes.columns,
        "coalesce(leader_id, first_id) AS component_id",
        "coalesce(leader, node) = node AS is_leader",
    )


def _contract_to_stars(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each linked, non-root ``node`` to its ``parent``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A step needs only a minimum per node, never an adjacency list.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    for join_key in cycle(["parent", "node"]):
        edges = workspace.store(edges.distinct())
        endpoints = edges.selectExpr(
            f"stack(2, node, parent, parent, NULL) AS ({join_key}, smaller)"
        )
        unconverged = workspace.store(
            endpoints.groupBy(join_key)
            .agg(F.min("smaller").alias("lowest"), count("*").alias("degree"))
            .where("lowest IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if unconverged.isEmpty():
            return edges
        node_sql = (
            "node"
            if join_key == "parent"
            else "if(parent > lowest, parent, node) AS node"
        )
        joined = salted_join(edges, unconverged, [join_key], "left")
        edges = joined.selectExpr(node_sql, "coalesce(lowest, parent) AS parent")


def union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in place. A set's label is its smallest index."""
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels[:] = grandparents
