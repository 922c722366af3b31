"""Profile table columns before key and length constraints are enforced."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from postloom.operators.frames import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts and the maximum string length per column.

    Each table is scanned once and unpivoted into narrow rows, so equal values are pre-aggregated
    before the single large shuffle. An empty table still produces one row per column.
    """
    metadata_rows, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for column_no, field in enumerate(df.schema, len(metadata_rows)):
            is_text = isinstance(field.dataType, StringType)
            metadata_rows.append(
                f"({column_no}, '{table_name}', '{field.name}', {is_text})"
            )
            stack_args.append(f"{column_no}, {_build_cell_expr(field)}")
        unpivot_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, whole, text)"
        unpivoted_dfs.append(df.selectExpr(unpivot_sql))
    is_null = F.expr("whole IS NULL AND text IS NULL")
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "whole", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.length("text")).alias("max_chars"),
        )
    )
    metadata_df = stats_df.sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} AS names (column_no, table_name, column_name, is_text)"
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .withColumn("max_chars", F.when(F.col("is_text"), F.col("max_chars")))
        .drop("column_no", "is_text")
    )


def _build_cell_expr(field: StructField) -> str:
    """Return SQL that encodes a column as a bigint or a string, keeping distinct values distinct."""
    if isinstance(field.dataType, IntegralType):
        return f"bigint(`{field.name}`), string(NULL)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros(`{field.name}`), string(NULL)"
    return f"bigint(NULL), string(`{field.name}`)"
