"""Sample sources to target mixture weights by allocating a token budget hierarchically.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings first, and to the parent's siblings only once they are all at
capacity. Each leaf samples documents in a seeded order, over multiple epochs if needed, until it
reaches its budget. This reduces to one cutoff per leaf, so documents are filtered in place and no
source needs a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.columns import json_literal, pack_columns, unpack_columns
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: its grouping column and the relative weights of its nodes."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, name: Column) -> Column:
        """Return a node's weight, falling back to the default for unlisted or null names."""
        configured_weight = F.try_element_at(
            json_literal(dict(self.weights), "map<string,double>"), name
        )
        return F.coalesce(configured_weight, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """The sampled ``docs``, and ``leaves`` with ``path, n_docs, n_tokens, capacity, budget``."""

    docs: DataFrame
    leaves: DataFrame


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    token_count: Column,
    *,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
) -> Mixture:
    """Sample documents totalling ``budget`` tokens, by default ``budget_share`` of all tokens.

    A document is returned once per zero-based ``epoch`` in which it is sampled, up to
    ``max_epochs`` times. It is sampled if at least half of its tokens fit within its leaf's budget,
    so each leaf deviates from its budget by at most half a document. The sample is deterministic
    for a given seed and independent of partitioning.

    Rows with a null or zero token count, or under a zero-weight node, are never sampled. Long
    documents are not truncated. Null is a valid node name. Rows with the same id (including null)
    and token count share a sampling key and are sampled together. When siblings tie for a leftover
    token, the tie is broken by name. Empty input gives empty output. Other columns pass through
    unless they share a name with the added ``n_tokens`` or ``epoch``.
    """
    if not levels or max_epochs < 1 or min(budget or 0, budget_share) < 0:
        raise ValueError(
            "mixing needs a level, an epoch and a budget that is not negative"
        )
    # Use a generator so Spark evaluates the token count once; a filter and two columns depend on it.
    packed = pack_columns(
        docs,
        path=F.array(*(F.col(level.column).cast("string") for level in levels)),
        n_tokens=F.explode(F.array(token_count.cast("long"))),
    )
    doc_hash = F.xxhash64(F.lit(seed), F.col("row")[id_column], "n_tokens")
    packed = packed.filter("n_tokens > 0").withColumn("identity", doc_hash)
    doc_sizes = materialize(packed.drop("row"))
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
    )
    if budget is None:
        budget = round(budget_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0))
    leaves = materialize(allocate_budget(leaves, levels, budget, max_epochs))
    quotas = leaves.selectExpr(
        "path",
        "n_docs",
        "budget div n_tokens AS full_epochs",
        "budget % n_tokens AS remainder",
    )
    cutoffs = materialize(
        quotas.join(_find_sampling_cutoffs(doc_sizes, quotas), "path", "left")
    )
    in_last_epoch = F.coalesce(_sampling_key() <= F.col("last_draw"), F.lit(False))
    sampled = (
        lookup_join(
            packed, cutoffs, "path", "left", keys_from=doc_sizes, salt_by=["identity"]
        )
        .withColumn(
            "n_epochs", (F.col("full_epochs") + in_last_epoch.cast("int")).cast("int")
        )
        .filter("n_epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("n_epochs") - 1)))
    )
    return Mixture(
        unpack_columns(sampled, n_tokens=F.col("n_tokens"), epoch=F.col("epoch")),
        leaves,
    )


def allocate_budget(
    leaves: DataFrame, levels: Sequence[Level], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate top-down, adding ``capacity`` and ``budget`` to leaves with ``path, n_tokens``."""
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    has_positive_weight = F.array_min(F.array(*weights)) > 0
    leaves = leaves.withColumn(
        "capacity", F.col("n_tokens") * max_epochs * has_positive_weight.cast("int")
    )
    allocations = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if allocations is None:
            nodes = nodes.withColumn("available", F.lit(budget).cast("long"))
        else:
            nodes = nodes.join(allocations.toDF("parent", "available"), "parent")
        allocations = _allocate_among_siblings(nodes)
    return leaves.join(allocations, "path", "left").fillna(0, "budget")


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` per node, at the rate that uses the full budget.

    This is weighted water-filling: nodes saturate in order of capacity per unit of weight. Each
    node gives a candidate rate by assuming that only the nodes before it are saturated. No
    candidate exceeds the true rate and one equals it, so the maximum is used. Allocations are then
    rounded to whole tokens with the largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_rate = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(saturation_rate, "path")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(saturation_rate.desc(), F.desc("path"))
    )
    is_below_capacity = F.col("whole") < F.col("capacity")
    remainder_window = sibling_window.orderBy(
        ~is_below_capacity, F.col("whole") - F.col("share"), "path"
    )
    n_unallocated = F.col("available") - F.sum("whole").over(sibling_window)
    should_round_up = is_below_capacity & (
        F.row_number().over(remainder_window) <= n_unallocated
    )
    return (
        nodes.withColumn(
            "rate", (F.col("available") - preceding_capacity) / remaining_weight
        )
        .withColumn(
            "share",
            F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
        )
        .withColumn("whole", F.floor("share"))
        .select("path", (F.col("whole") + should_round_up.cast("int")).alias("budget"))
    )


def _sampling_key() -> Column:
    """Return the seeded sort key that orders documents in a leaf's final, partial epoch."""
    return F.shiftrightunsigned(F.xxhash64("identity", "full_epochs"), 1)


def _find_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the sampling key at which each leaf's final epoch reaches ``remainder`` tokens.

    For a leaf with ``n`` documents, the key space is split into ``sqrt(n)`` ranges. Cumulative
    token totals identify the range containing the cutoff, and only that range is sorted.
    """
    keyed_docs = (
        lookup_join(doc_sizes, quotas.filter("remainder > 0"), "path")
        .withColumn("draw", _sampling_key())
        .withColumn("range", F.expr(f"draw div ({2**63 - 1} div ceil(sqrt(n_docs)))"))
    )

    def find_cutoff_group(
        df: DataFrame, partition_columns: list[str], order_column: str
    ) -> DataFrame:
        totals = df.groupBy(*partition_columns, order_column, "remainder").agg(
            F.sum("n_tokens").alias("own")
        )
        preceding_tokens = F.sum("own").over(
            Window.partitionBy(*partition_columns).orderBy(order_column)
        ) - F.col("own")
        remainders = totals.withColumn(
            "remainder", F.col("remainder") - preceding_tokens
        )
        return remainders.filter("remainder BETWEEN 1 AND own")

    cutoff_ranges = materialize(
        find_cutoff_group(keyed_docs, ["path"], "range").drop("own")
    )
    docs_in_range = keyed_docs.drop("remainder").join(cutoff_ranges, ["path", "range"])
    cutoff_expr = "IF(2 * remainder >= own, draw, draw - 1) AS last_draw"
    return find_cutoff_group(docs_in_range, ["path", "range"], "draw").selectExpr(
        "path", cutoff_expr
    )
