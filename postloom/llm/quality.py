"""Filter low-quality documents with heuristic rules calibrated on labelled data.

Each rule compares a ratio of text metrics with a baseline limit. A document's ``severity`` is the
maximum of ``ratio / limit`` across rules. A single severity cutoff therefore scales all limits at
once, and the bound on the false rejection rate holds for all rules jointly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.columns import let, null_to_empty, pack_columns, unpack_columns, words
from postloom.llm.risk import calibrate_cutoffs
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Candidate severity cutoffs, from 0.25x to 16x the baseline limits.
CUTOFF_GRID = tuple(2 ** (step / 4) for step in range(-8, 17))


@dataclass(frozen=True)
class Rule:
    """A baseline ``limit`` on the ratio ``part / whole`` of two ``compute_text_metrics`` fields."""

    name: str
    part: str
    whole: str
    limit: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.3),
)


@dataclass(frozen=True)
class QualityResult:
    """The evaluated ``docs``, and the per-stratum ``cutoffs`` with their calibration statistics."""

    docs: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
    keep_text: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityResult:
    """Add text metrics, ``base_failed``, ``severity``, ``worst_rule``, ``cutoff`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words or more than 20% of its words are in
    repeated passages. Any other text is kept unless its severity exceeds its stratum's cutoff. No
    rule is fitted to ``labels`` (1 is good, 0 is bad), so all of them serve as the holdout set. See
    ``risk.calibrate_cutoffs`` for the guarantee, which applies to texts that pass the base rules.
    If no cutoff can be certified for a stratum, its cutoff is null and only the base rules apply.
    Texts are read once and not shuffled. With ``keep_text=False``, they are also neither
    materialized nor returned.

    All rows are returned regardless of length, and empty input gives empty output. Null and empty
    texts have all-zero metrics and fail. A severity equal to the cutoff passes. Null is a valid
    stratum. Calibration ignores null ids and labels, counts duplicate texts once, and treats a text
    as good if any of its labels is good. Other columns pass through unless they share a name with
    an added one.
    """
    packed = pack_columns(
        docs,
        id=F.col(id_column),
        version=F.xxhash64(text_column),
        stratum=F.to_json(F.struct(*strata)),
    )
    # Use a generator so Spark computes the metrics once, however many columns and filters use them.
    with_metrics = packed.select(
        "*", F.inline(F.array(compute_text_metrics(F.col("row")[text_column])))
    )
    metric_names = with_metrics.columns[len(packed.columns) :]
    if not keep_text:
        with_metrics = with_metrics.withColumn(
            "row", F.col("row").dropFields(text_column)
        )
    n_words = F.col("n_words")
    exceeds_repeat_limit = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    with_metrics = materialize(
        with_metrics.withColumns(
            {
                "base_failed": (n_words < MIN_WORDS) | exceeds_repeat_limit,
                "worst": _worst_rule_severity(rules),
            }
        )
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    cutoffs = materialize(
        calibrate_cutoffs(
            _build_holdout(with_metrics, doc_labels),
            CUTOFF_GRID,
            max_false_rejection,
            confidence,
        )
    )
    cutoff_lookup = cutoffs.select("stratum", "cutoff")
    is_within_cutoff = F.col("cutoff").isNull() | (
        F.col("worst.severity") <= F.col("cutoff")
    )
    evaluated = unpack_columns(
        lookup_join(
            with_metrics, cutoff_lookup, "stratum", "left", salt_by=["id", "version"]
        ),
        **{name: F.col(name) for name in [*metric_names, "base_failed"]},
        kept=~F.col("base_failed") & is_within_cutoff,
        severity=F.col("worst.severity"),
        worst_rule=F.col("worst.rule"),
        cutoff=F.col("cutoff"),
    )
    return QualityResult(evaluated, cutoffs)


def _worst_rule_severity(rules: Sequence[Rule]) -> Column:
    def compute_severity(rule: Rule) -> Column:
        ratio = F.col(rule.part) / F.greatest(rule.whole, F.lit(1))
        return F.struct(
            (ratio / rule.limit).alias("severity"), F.lit(rule.name).alias("rule")
        )

    return F.array_max(F.array(*map(compute_severity, rules)))


def _build_holdout(with_metrics: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Return one example per stratum and distinct labelled text that passes the base rules."""
    labels_by_id = (
        doc_labels.dropna()
        .groupBy("id")
        .agg(F.max(F.col("label").cast("int") == 1).alias("good"))
    )
    return (
        with_metrics.filter("NOT base_failed")
        .join(labels_by_id, "id")
        .groupBy("stratum", "version")
        .agg(F.max("worst.severity").alias("score"), F.max("good").alias("is_good"))
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    * ``n_capitals`` and ``n_non_letters``: uppercase and non-letter characters within words.
    """
    text = null_to_empty(text)

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so the exact comparison is skipped when all n-gram hashes are distinct.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)["words"]
            next_ngram = F.get(sorted_ngrams, i + 1)["words"]
            return entry["words"].eqNullSafe(prev_ngram) | entry["words"].eqNullSafe(
                next_ngram
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_ngrams, is_duplicate), lambda entry: entry["start"]
            )
        )

    def count_covered_words(repeated_starts: Column) -> Column:
        newly_covered = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    n_covered = let(
        let(F.sort_array(F.transform(starts, build_ngram_entry)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(tokens) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(tokens) - REPEAT_WINDOW, 0)
        .otherwise(n_covered)
    )
