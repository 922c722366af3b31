"""Community detection by greedy modularity optimization (Louvain method; Blondel et al., 2008)."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.graph.components import relabel_nodes
from postloom.operators.frames import union_all
from postloom.operators.joins import KeySalter, lookup_join
from postloom.scratch import IterationCheckpointer, materialize_with_metric

# Once two sweeps together gain less modularity than this, merging communities is more effective.
_MIN_MODULARITY_GAIN = 0.005
_FLOAT_TOLERANCE = 1e-12


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every ``node, target, weight`` edge in both directions, merging parallel edges."""
    mirrored = edges.selectExpr(
        "stack(2, node, target, target, node) AS (node, target)", "weight"
    )
    return _merge_parallel_edges(mirrored)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "target").agg(F.sum("weight").alias("weight"))


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``node, community`` for the materialized output of ``symmetrize_edges``.

    Nodes move to the neighbouring community with the highest modularity gain. Each community is
    then contracted to one node of the next level, until modularity stops improving. Unlike plain
    label propagation, modularity prevents a hub from pulling all nodes into one community.
    """
    assignment, gain = _optimize_modularity(edges, level=0)
    level_assignment = assignment
    levels = itertools.count(1)
    edge_checkpointer = IterationCheckpointer()
    assignment_checkpointer = IterationCheckpointer()
    while gain > _FLOAT_TOLERANCE:
        edges = edge_checkpointer.store(
            _merge_parallel_edges(
                relabel_nodes(edges, level_assignment, "node", "target")
            )
        )
        level_assignment, gain = _optimize_modularity(edges, next(levels))
        assignment = assignment_checkpointer.store(
            relabel_nodes(assignment, level_assignment, "community")
        )
    return assignment


def _optimize_modularity(edges: DataFrame, level: int) -> tuple[DataFrame, float]:
    """Return the best ``node, community`` assignment found at one level and its modularity gain.

    Each sweep moves only half the nodes, selected by hash, so neighbours rarely swap communities
    and results are deterministic. Edges are salted and partitioned once for all sweeps.
    """
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    strengths, total_strength = materialize_with_metric(strengths, F.sum("strength"))
    assignment = strengths.withColumn("community", F.col("node"))
    history = []
    salter = KeySalter.fit(edges, ["target"])
    # Keep four checkpoints: the loop ends at most two sweeps after the best one, and each sweep
    # is scored while the next is checkpointed.
    checkpointer = IterationCheckpointer(keep=4)
    with salter.laid_out(
        lookup_join(edges.filter("node <> target"), strengths, "node")
    ) as salted_edges:
        for sweep in itertools.count():
            can_move = (
                F.pmod(F.xxhash64("node", F.lit(level), F.lit(sweep // 2)), 2)
                == sweep % 2
            )
            moves = _propose_moves(
                salted_edges, salter, assignment, can_move, total_strength or 1
            )
            updated, modularity = checkpointer.store_measured(
                moves, F.sum("modularity")
            )
            history.append((round(modularity or 0.0, 12), assignment))
            assignment = updated.drop("modularity")
            scores = [score for score, _ in history]
            if sweep >= 2 and max(scores) - max(scores[:-2]) < _MIN_MODULARITY_GAIN:
                best_score, assignment = max(history, key=lambda entry: entry[0])
                return assignment.select("node", "community"), best_score - scores[0]


def _propose_moves(
    salted_edges: DataFrame,
    salter: KeySalter,
    assignment: DataFrame,
    can_move: Column,
    total_strength: int,
) -> DataFrame:
    """Return each node's next community and its ``modularity`` contribution before the move."""
    volumes = assignment.groupBy("community").agg(F.sum("strength").alias("volume"))
    assignment = lookup_join(assignment, volumes, "community")
    neighbours = assignment.selectExpr("node AS target", "community", "volume")
    community_edges = salter.join(salted_edges, neighbours, "inner")
    candidates = (
        union_all([community_edges, assignment.selectExpr("*", "0L AS weight")])
        .groupBy("node", "strength", "community", "volume")
        .agg(
            F.sum("weight").alias("pull"),
            F.max(F.col("target").isNull()).alias("is_home"),
        )
    )

    def weight_above_expected(volume: Column) -> Column:
        return F.col("pull") - F.col("strength") * (volume / total_strength)

    gain = weight_above_expected(F.expr("volume - IF(is_home, strength, 0)"))
    current_modularity = F.when(
        F.col("is_home"), weight_above_expected(F.col("volume")) / total_strength
    )
    return (
        candidates.filter(can_move | F.col("is_home"))
        .groupBy("node", "strength")
        .agg(
            F.max_by("community", F.struct(gain, "is_home", "community")).alias(
                "community"
            ),
            F.max(current_modularity).alias("modularity"),
        )
    )
