"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.paths import find_roots
from postloom.operators.joins import lookup_join
from postloom.scratch import IterationCheckpointer, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root``, where ``root`` is the component's lowest id. Roots get no row.

    ``edges`` has ``node, target`` in either direction. Each iteration links every node to its
    smallest lower-id neighbour and contracts the resulting trees to their roots. The number of
    iterations is logarithmic, and small if edges mostly point to older ids.
    """
    checkpointer = IterationCheckpointer()
    root_mappings = []
    edges, n_edges = checkpointer.store_measured(
        _orient_edges_descending(edges), F.count("*")
    )
    while n_edges:
        parents = materialize(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        root_mappings.append(find_roots(parents).select("node", "root"))
        contracted = relabel_nodes(edges, root_mappings[-1], "node", "target")
        edges, n_edges = checkpointer.store_measured(
            _orient_edges_descending(contracted), F.count("*")
        )
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        roots = checkpointer.store(
            relabel_nodes(mapping, roots, "root").unionByName(roots)
        )
    return roots


def _orient_edges_descending(edges: DataFrame) -> DataFrame:
    """Return distinct edges directed from the higher id to the lower, without self-loops."""
    oriented = edges.filter("node <> target").selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    return oriented.distinct()


def relabel_nodes(df: DataFrame, id_mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in ``columns`` using a two-column mapping. Unmapped ids are unchanged."""
    joined = df
    for column in columns:
        column_mapping = id_mapping.toDF(column, f"new_{column}")
        joined = lookup_join(joined, column_mapping, column, "left", keys_from=df)
    return joined.select(
        *(
            F.coalesce(f"new_{name}", name).alias(name) if name in columns else name
            for name in df.columns
        )
    )
