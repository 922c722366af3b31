"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.definitions import load_query_definitions

_SYLLABLES = "ka lo mi ren tu sha vi dor ne pa qui zel ón ß çe".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate a text of ``n_words`` random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "Two Words",
    "ÉCOLE İstanbul K no break space\x1c\x85 nul\x00 \U0001f600\U0001f600 汉字かな",
    "it's  they'll   12 345\r\n\r\nend. ",
    "same same same same same same same",
    prose(0, 40_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant ``mine`` columns whose names may collide with an operator's own columns."""
    return docs_df.select(
        "*", *(F.lit("mine").alias(name) for name in ("row", "a.b", *column_names))
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return pa.table(
            connection.sql(load_query_definitions("postloom.llm")[query_name])
        )
