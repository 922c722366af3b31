"""Parse JSON lines into typed documents, recording a reject reason for each invalid line."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.shapes import RejectReason, JsonObject, is_object

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


class _ParseExpressions(NamedTuple):
    """Column expressions for ``parse_lines``. Each references earlier fields by column name."""

    raw: Column
    suspicion: Column
    tree: Column
    reason: Column
    doc: Column


def _from_json(shape: JsonObject) -> Column:
    return F.from_json(
        "line",
        shape.read_type().add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )


def _add_pushdown_barrier(*columns: Column | str) -> Column:
    """Pass columns through a generator so that filter pushdown does not repeat the parse."""
    return F.inline(F.array(F.struct(*columns)))


@cache
def _build_parse_expressions(shape: JsonObject) -> _ParseExpressions:
    """Build the parse expressions, cached per schema because it takes about a thousand JVM calls."""
    raw = F.col("raw")
    initial_error = F.col("suspicion")
    variant = F.col("tree")
    is_corrupt = raw.isNull() | raw[_CORRUPT_RECORD_COLUMN].isNotNull()
    error_code = (
        F.when(initial_error.isNull(), None)
        .when(
            is_object(variant), F.least(shape.structure_fault(variant), initial_error)
        )
        .otherwise(RejectReason.MALFORMED.value)
    )
    return _ParseExpressions(
        raw=_from_json(shape),
        suspicion=F.when(is_corrupt, RejectReason.BAD_VALUE.value).otherwise(
            shape.value_fault(raw)
        ),
        tree=F.when(initial_error.isNotNull(), F.try_parse_json("line")),
        reason=F.try_element_at(
            F.lit([reason.name.lower() for reason in RejectReason]), error_code
        ),
        doc=F.when(F.col("reason").isNull(), shape.stored(raw)),
    )


def parse_lines(lines: DataFrame, shape: JsonObject) -> DataFrame:
    """Parse and validate the ``line`` column, preserving every row and all other columns.

    A valid line gets a typed ``doc``. An invalid one keeps its ``line`` and gets a ``reason``.
    Lines are parsed once; only those that fail validation are reparsed to determine the reason.
    """
    exprs = _build_parse_expressions(shape)
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return (
        lines.withColumn("raw", exprs.raw)
        .withColumn("suspicion", exprs.suspicion)
        .withColumn("tree", exprs.tree)
        .select(
            *passthrough_columns,
            "line",
            _add_pushdown_barrier("raw", exprs.reason.alias("reason")),
        )
        .select(
            *passthrough_columns,
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            exprs.doc.alias("doc"),
        )
    )


def get_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return ``seq`` and the top-level fields of every valid line."""
    return parsed_df.filter(F.col("reason").isNull()).select("seq", "doc.*")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``seq``, ``reason`` and the original ``line`` of every invalid line."""
    return parsed_df.filter(F.col("reason").isNotNull()).select("seq", "reason", "line")


def decode_lines(lines: DataFrame, shape: JsonObject) -> DataFrame:
    """Replace ``line`` with ``raw``: its decoded values, without validation or type conversion.

    ``raw`` is null unless the line is a single JSON object. A nested object or array of the wrong
    type becomes null without affecting the other fields.
    """
    raw = F.col("raw")
    is_parsable = raw[_CORRUPT_RECORD_COLUMN].isNull() | is_object(
        F.try_parse_json("line")
    )
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return lines.withColumn("raw", _from_json(shape)).select(
        *passthrough_columns,
        _add_pushdown_barrier(
            F.when(is_parsable, raw.dropFields(_CORRUPT_RECORD_COLUMN)).alias("raw")
        ),
    )
