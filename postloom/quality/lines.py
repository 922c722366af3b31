"""Find value-level violations in raw lines. Every JSON object is checked, valid or not."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.text import exceeds_max_chars
from postloom.model.documents import InputSpec
from postloom.model.tables import CONTEXT_DICTIONARIES, Field, Table
from postloom.operators.shapes import JsonShape


def _iter_source_fields(
    input_spec: InputSpec,
) -> Iterator[tuple[Table, Field, JsonShape]]:
    for table in input_spec.tables:
        for field in table.source_fields:
            yield table, field, input_spec.shape.members[table.path_of(field)]


def _build_violation_array(
    table: Table,
    field: Field,
    is_violation: Callable[[Column], Column],
    build_details: Callable[[Column], list[Column]] = lambda value: [],
) -> Column:
    """Return an array with one struct per violating value of a column within a line."""
    raw_col = F.col(f"raw.{table.path_of(field)}")

    def build_violation(value: Column, index: Column) -> Column:
        position = index + 1 if table.array else index
        location_cols = [
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
        ]
        return F.when(
            is_violation(value),
            F.struct(
                *location_cols, "seq", position.alias("pos"), *build_details(value)
            ),
        )

    violations = F.transform(
        raw_col if table.array else F.array(raw_col), build_violation
    )
    return F.coalesce(violations, F.array())


def _explode_violations(
    decoded_df: DataFrame, violation_arrays: list[Column]
) -> DataFrame:
    objects_df = decoded_df.filter(F.col("raw").isNotNull())
    return objects_df.select(F.inline(F.array_compact(F.concat(*violation_arrays))))


def find_missing_required_values(
    decoded_df: DataFrame, input_spec: InputSpec
) -> DataFrame:
    """List null or missing values in required columns by line and array position (``pos``).

    A missing domain or entity id is reported only once, on the context row that references it.
    """
    return _explode_violations(
        decoded_df,
        [
            _build_violation_array(table, field, shape.is_null)
            for table, field, shape in _iter_source_fields(input_spec)
            if field.required
            and not (table in CONTEXT_DICTIONARIES and field.name == "id")
        ],
    )


def find_length_violations(decoded_df: DataFrame, input_spec: InputSpec) -> DataFrame:
    """List strings over their column's limit, and whether loading will truncate, drop or reject."""

    def build_length_violations(
        table: Table, field: Field, clean: Callable[[Column], Column]
    ) -> Column:
        def build_details(value: Column) -> list[Column]:
            text = clean(value)
            default_action = F.when(
                exceeds_max_chars(text, field.max_chars), "reject"
            ).otherwise("cut")
            action = F.lit("drop") if field.drops_long_rows else default_action
            return [F.length(text).alias("n_chars"), action.alias("action")]

        return _build_violation_array(
            table,
            field,
            lambda value: F.length(clean(value)) > field.max_chars,
            build_details,
        )

    return _explode_violations(
        decoded_df,
        [
            build_length_violations(table, field, shape.cleaned)
            for table, field, shape in _iter_source_fields(input_spec)
            if field.max_chars
        ],
    )
