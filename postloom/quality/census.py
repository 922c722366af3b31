"""Profile the JSON key paths in raw lines to detect schema drift and fields the import ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import repartition_if_few_files
from postloom.operators.shapes import JsonObject

_NODE_ARRAY_TYPE = "array<struct<path: string, value: variant, is_key: boolean>>"
# Expand the current level's nodes into their children: object members and array elements.
_NEXT_LEVEL_SQL = """
    flatten(transform(walk.level, node -> coalesce(
        transform(
            map_entries(try_variant_get(node.value, '$', 'map<string,variant>')),
            member -> struct(concat_ws('.', node.path, member.key) AS path,
                             member.value AS value, true AS is_key)),
        transform(
            IF(node.path IS NULL, NULL, try_variant_get(node.value, '$', 'array<variant>')),
            element -> struct(node.path AS path, element AS value, false AS is_key)),
        array())))
"""
# The opening bracket count bounds the nesting depth. Iterations past the deepest level are no-ops.
_EXTRACT_KEYS_SQL = f"""
    aggregate(
        sequence(0, regexp_count(line, '[\\\\[{{]')),
        named_struct(
            'level', CAST(array(struct(NULL, try_parse_json(line), false)) AS {_NODE_ARRAY_TYPE}),
            'keys', CAST(array() AS array<struct<path: string, is_null: boolean>>)),
        (walk, step) -> IF(size(walk.level) = 0, walk, named_struct(
            'level', {_NEXT_LEVEL_SQL},
            'keys', concat(walk.keys, transform(
                filter(walk.level, node -> node.is_key),
                node -> struct(node.path AS path,
                               node.value IS NULL OR is_variant_null(node.value) AS is_null))))),
        walk -> sort_array(walk.keys))
"""


def profile_json_keys(lines_df: DataFrame, shape: JsonObject) -> DataFrame:
    """Return line, value and null counts per dotted key path, and whether ``shape`` defines it.

    Each line is traversed breadth-first, to any depth, in a single expression. Its keys are sorted
    to flag the first occurrence of each path, so only one row per task and path is shuffled.
    """
    flagged_keys_sql = """transform(keys, (key, at) -> struct(
        key.path, key.is_null, NOT key.path <=> get(keys, at - 1).path))"""
    return (
        repartition_if_few_files(lines_df, "seq")
        .selectExpr(f"explode(array({_EXTRACT_KEYS_SQL})) AS keys")
        .selectExpr(f"inline({flagged_keys_sql}) AS (path, is_null, is_first)")
        .groupBy("path")
        .agg(
            F.count_if("is_first").alias("n_lines"),
            F.count("*").alias("n_values"),
            F.count_if("is_null").alias("n_null"),
        )
        .withColumn("is_known", F.col("path").isin(*shape.members))
    )
