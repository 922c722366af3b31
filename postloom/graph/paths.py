"""Find the roots and sinks of a directed graph by pointer doubling.

Each iteration advances a node's pointer to its target's target, so a chain of length n takes about
log2(n) iterations. Every iteration is materialized to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import can_broadcast, union_all
from postloom.operators.joins import lookup_join
from postloom.scratch import IterationCheckpointer, materialize, materialize_with_metric

# Once the pointers can be broadcast, extra jumps need no shuffle, so each iteration does several.
_MAX_BROADCAST_JUMPS = 5
# Only pointers in a cycle reach this limit. They are dropped before the step count overflows.
_MAX_STEPS = 2**61


def _flag_resolved_pointers(pointers: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag ``node, target, steps`` pointers as ``arrived`` if the target has no outgoing edge."""
    non_sinks = edges.selectExpr("node AS target", "false AS arrived").distinct()
    return lookup_join(pointers, non_sinks, "target", "left").fillna({"arrived": True})


def _advance_pointers(
    pointers: DataFrame, next_hops: DataFrame, how: str = "inner"
) -> DataFrame:
    """Advance each pointer along its target's pointers in ``next_hops``, summing the steps."""
    joined = lookup_join(
        pointers.selectExpr(
            "node", "target AS via", "steps AS taken", "arrived AS had_arrived"
        ),
        next_hops.selectExpr("node AS via", "target", "steps", "arrived"),
        "via",
        how,
    )
    return joined.selectExpr(
        "node",
        "coalesce(target, via) AS target",
        "taken + coalesce(steps, 0) AS steps",
        "coalesce(arrived, had_arrived) AS arrived",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` from materialized ``node, target`` edges, at most one per node.

    Roots are omitted, as are nodes that lead into a cycle, which are the ones remaining when an
    iteration resolves no new node. Resolved nodes are not rewritten in later iterations.
    """
    counts = F.expr("array(count_if(arrived), count_if(NOT arrived))")
    frontier = _flag_resolved_pointers(
        edges.selectExpr("node", "target", "1L AS steps"), edges
    )
    resolved_dfs = []
    while True:
        pointers, (n_resolved, n_pending) = materialize_with_metric(frontier, counts)
        resolved_dfs.append(pointers.filter("arrived"))
        if not (n_resolved and n_pending):
            return union_all(resolved_dfs).selectExpr(
                "node", "target AS root", "steps AS depth"
            )
        frontier = pointers.filter("NOT arrived")
        next_hops = union_all([*resolved_dfs[:-1], pointers])
        for how in (
            ["left"] * _MAX_BROADCAST_JUMPS if can_broadcast(next_hops) else ["inner"]
        ):
            frontier = _advance_pointers(frontier, next_hops, how)


def find_sinks(edges: DataFrame) -> DataFrame:
    """Return ``node, sink, distance`` for each reachable sink, given materialized, distinct edges.

    Most nodes have one outgoing edge. These are first traced to the nearest sink or fork (a node
    with several), leaving a much smaller graph of forks, and then inherit their fork's sinks.
    """
    successors = materialize(
        edges.groupBy("node").agg(
            F.min("target").alias("target"), F.expr("count(*) > 1 AS forks")
        )
    )
    chain_ends = find_roots(successors.filter("NOT forks")).toDF(
        "node", "target", "steps"
    )
    chains = materialize(_flag_resolved_pointers(chain_ends, successors))
    fork_edges = lookup_join(
        edges, successors.filter("forks").select("node"), "node", "left_semi"
    )
    first_hops = _flag_resolved_pointers(
        fork_edges.selectExpr("node", "target", "1L AS steps"), successors
    )
    fork_sinks = _resolve_shortest_pointers(
        _advance_pointers(first_hops, chains, "left")
    )
    inherited_sinks = _advance_pointers(chains.filter("NOT arrived"), fork_sinks)
    resolved = union_all([chains.filter("arrived"), fork_sinks, inherited_sinks])
    return resolved.selectExpr("node", "target AS sink", "steps AS distance")


def _resolve_shortest_pointers(pointers: DataFrame) -> DataFrame:
    """Return the shortest resolved pointer per node and sink. Nodes may have several pointers.

    Each iteration propagates the sinks known at each target. A pointer jumps ahead only if its
    target has exactly one pending pointer, so pending pointers never multiply, even in dense
    graphs. Distances have converged once an iteration improves none, even if there are cycles.
    """
    counts = F.expr(
        "array(count_if(arrived AND NOT steps <=> known), count_if(NOT arrived))"
    )
    candidates = pointers.withColumn("known", F.lit(None).cast("bigint"))
    checkpointer = IterationCheckpointer()
    while True:
        shortest = candidates.groupBy("node", "target", "arrived").agg(
            F.min("steps").alias("steps"), F.min("known").alias("known")
        )
        state, (n_improved, n_pending) = checkpointer.store_measured(shortest, counts)
        resolved = state.filter("arrived").drop("known")
        pending = state.filter("NOT arrived")
        if not (n_improved and n_pending):
            return resolved
        jumps = pending.groupBy("node", "arrived").agg(
            F.expr("IF(count(*) = 1, min(target), node) AS target"),
            F.expr("IF(count(*) = 1, min(steps), 0) AS steps"),
        )
        advanced = _advance_pointers(pending, resolved.unionByName(jumps))
        valid_pointers = advanced.filter(f"node <> target AND steps < {_MAX_STEPS}")
        candidates = union_all(
            [resolved.withColumn("known", F.col("steps")), valid_pointers]
        )
