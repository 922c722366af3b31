"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if df.schema.simpleString() == schema.simpleString():
        return df
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_few_files(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition input from a few small files so that expensive per-row work uses every core.

    Input with at least one file or full split per core is already parallel and is not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    full_splits = _estimate_size_bytes(df) // spark._jconf.filesMaxPartitionBytes()
    has_enough_splits = max(len(df.inputFiles()), full_splits) >= cores
    return df if has_enough_splits else df.repartition(cores, unique_column)
