"""Column expressions that several text operators share."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark may inline a plain column into a lambda, where it is recomputed for every element.
    Aggregating an empty array binds the value instead and, unlike ``transform``, copies no result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def null_to_empty(text: Column | str) -> Column:
    """Replace a null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split a text on ASCII whitespace. A null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def extract_terms(text: Column | str) -> Column:
    """Return the lowercased runs of letters and digits. A null text gives an empty array."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def json_literal(value: object, data_type: str) -> Column:
    """Return a literal that is sent to the JVM as one JSON string and parsed once during planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_constant(
    df: DataFrame, name: str, constant: pa.Scalar, body: Callable[[Column], Column]
) -> DataFrame:
    """Add the column ``name``, which ``body`` computes from a multi-megabyte constant.

    The constant is a scalar subquery on a single-row table. As a literal expression it would be
    printed in full in every plan description, and Spark keeps those in memory.
    """
    constant_df = df.sparkSession.createDataFrame(
        pa.table({"value": pa.repeat(constant, 1)})
    )
    barrier_column, constant_column = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("fence", "constant")
    )
    # The explode stops Spark from pushing the constant down, where every row would get a copy.
    augmented = df.withColumn(barrier_column, F.explode(F.lit([0]))).withColumn(
        constant_column, constant_df.scalar()
    )
    return augmented.withColumn(name, let(F.col(constant_column), body)).drop(
        barrier_column, constant_column
    )


def pack_columns(input_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the struct ``row``, avoiding name clashes with ``temp_columns``."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return input_df.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(packed: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, which replace any of the same name."""
    result_names = {name.lower() for name in results}
    input_columns = {
        name: F.col("row")[name]
        for name in packed.schema["row"].dataType.names
        if name in results or name.lower() not in result_names
    }
    return packed.select(
        *(column.alias(name) for name, column in (input_columns | results).items())
    )
