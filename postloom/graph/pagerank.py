"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import create_empty_df
from postloom.operators.joins import KeySalter, lookup_join
from postloom.scratch import IterationCheckpointer, materialize_with_metric


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return a ``score`` per distinct ``node``, given materialized ``node, target, weight`` edges.

    Scores sum to 1, so any mass not propagated along an edge, including that of dangling nodes, is
    redistributed uniformly. Each iteration therefore checkpoints only the incoming contributions
    and computes their sum in the same pass. Edges are partitioned once and never reshuffled.
    """
    nodes, n_nodes = materialize_with_metric(nodes, F.count("*"))
    uniform_score = 1 / max(n_nodes, 1)
    contributions = create_empty_df(nodes.sparkSession, "node bigint, received double")
    score = F.lit(uniform_score)
    salter = KeySalter.fit(edges, ["node"])
    checkpointer = IterationCheckpointer()
    with salter.laid_out(_compute_transition_weights(edges, damping)) as transitions:
        for _ in range(iterations):
            by_target = salter.join(transitions, contributions, "left").groupBy(
                F.col("target").alias("node")
            )
            contributions, total = checkpointer.store_measured(
                by_target.agg(F.sum(F.col("share") * score).alias("received")),
                F.sum("received"),
            )
            score = (
                F.coalesce("received", F.lit(0.0))
                + (1 - (total or 0.0)) * uniform_score
            )
    return nodes.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability as ``share``."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    return lookup_join(edges, out_weights, "node").select("node", "target", share)
