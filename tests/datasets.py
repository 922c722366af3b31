"""Build test datasets and compare Spark results with reference SQL run over them."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from postloom.sources.dataset import SCHEMAS
from tests import samples

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(4,3)": pa.decimal128(4, 3),
}
BASE_TIMESTAMP = datetime.datetime(2024, 3, 3, 23, 30, tzinfo=datetime.UTC)

# Synthetic strings that differ in case, whitespace and Unicode composition.
_TAGS = ["a", "A", "a ", "", None, "é", "é", "É", "￮", "\U0001f600", "b", "B"]
_URLS = [
    "https://www.Example.com/a",
    "HTTP://user:pw@x@WWW.EXAMPLE.COM:8080?q=%zz",
    "https://www.www.example.com:#x",
    "https://Éxample.com/a b@c",
    "example.com/https://a",
    " https://example.com",
    "ftp://example.com",
    "http://",
]
_OFFSET_SECONDS = [
    0,
    0.4,
    0.9,
    1,
    59.9,
    60,
    60.000001,
    61,
    1_800,
    1_860,
    3_600.000001,
    86_400,
    700_000,
]
_REFERENCE_TYPES = [
    "retweeted",
    "replied_to",
    "replied_to",
    "quoted",
    "Quoted",
    "mentioned",
]


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split(" ") for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Return tables with duplicates, nulls, ties, orphans, cycles, extreme ids and skewed keys."""
    rng = random.Random(seed)
    post_ids = [100, 101, -(2**63), 2**63 - 1, *range(1, 70)]
    author_ids = [1, 9, 3, -5, 2**63 - 1, *range(20, 27)]

    def skewed_choice(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_count() -> int | None:
        return rng.choice([None, -1, 0, 1, 1, 7, 2**31 - 1])

    def random_timestamp() -> datetime.datetime:
        return BASE_TIMESTAMP + datetime.timedelta(
            seconds=sum(rng.choices(_OFFSET_SECONDS, k=2))
        )

    def random_text() -> str | None:
        return rng.choice([None, "", "null", "two\nlines \U0001f600"])

    def random_post_id() -> int:
        return skewed_choice([*post_ids, 998, 999])

    def make_table(n_rows: int, make_row) -> list[tuple]:
        return [
            (key, *make_row()) for key in rng.sample(range(-30_000, 30_000), n_rows)
        ]

    def make_staged_post() -> tuple:
        lang_and_source = rng.choice(["en", "EN", "en "]), rng.choice(["web", ""])
        leading_fields = (
            skewed_choice(post_ids),
            skewed_choice(author_ids),
            random_text() or "",
            rng.random() < 0.3,
        )
        return (
            *leading_fields,
            *lang_and_source,
            random_count(),
            random_count(),
            random_count(),
            random_count(),
            random_timestamp(),
        )

    def make_context_row() -> tuple:
        return (
            skewed_choice([10, 500, *range(7)]),
            rng.choice(["x", "X", "x "]),
            random_text(),
        )

    def make_context_item() -> dict:
        return dict(zip(("id", "name", "description"), make_context_row()))

    def random_list(make_item) -> list:
        return [make_item() for _ in range(rng.randrange(4))]

    def random_post_line() -> str:
        return samples.post(
            id=skewed_choice([*post_ids[:20], 998, *range(300, 320)]),
            author_id=str(skewed_choice([*author_ids, 77])),
            created_at=random_timestamp().isoformat(),
            public_metrics=samples.make_post_metrics(like_count=random_count()),
            entities={
                "hashtags": random_list(
                    lambda: {"tag": skewed_choice([*_TAGS, "new"])}
                ),
                "urls": random_list(
                    lambda: {
                        "expanded_url": skewed_choice(_URLS),
                        "title": random_text(),
                    }
                ),
            },
            context_annotations=random_list(
                lambda: {"domain": make_context_item(), "entity": make_context_item()}
            ),
            referenced_tweets=random_list(
                lambda: {"id": random_post_id(), "type": rng.choice(_REFERENCE_TYPES)}
            ),
        )

    def with_sequence_numbers(lines: list[str]) -> list[tuple]:
        return list(zip(rng.sample(range(-(2**40), 2**40), len(lines)), lines))

    def make_corrections(original_rows: list[tuple], make_line) -> list[tuple]:
        corrected_seqs = [seq for seq, _ in original_rows if rng.random() < 0.7]
        return [
            (seq, make_line() if rng.random() < 0.9 else "{")
            for seq in [*corrected_seqs, 2**50]
        ]

    def random_author_line() -> str:
        return samples.make_author_line(
            id=skewed_choice([*author_ids, 77, 78]), name=rng.choice(["Al", "Bo"])
        )

    tables = {
        "author_lines": with_sequence_numbers(
            [line for line, _ in samples.AUTHOR_CASES] * 2
        ),
        "conversation_lines": with_sequence_numbers(
            [line for line, _ in samples.POST_CASES]
            + [random_post_line() for _ in range(90)]
        ),
        "staged_authors": [
            (
                key,
                random_text(),
                random_text(),
                random_text(),
                random_count(),
                random_count(),
                random_count(),
                random_count(),
            )
            for key in [1, 2, -5, *range(22, 40)]
        ],
        "staged_conversations": make_table(260, make_staged_post),
        "staged_annotations": make_table(
            150,
            lambda: (
                random_post_id(),
                *rng.choices("xX", k=2),
                Decimal(rng.randrange(-2, 9)) / 8,
            ),
        ),
        "staged_links": make_table(
            260,
            lambda: (
                random_post_id(),
                skewed_choice(_URLS),
                random_text(),
                random_text(),
            ),
        ),
        "staged_conversation_references": make_table(
            170,
            lambda: (
                random_post_id(),
                skewed_choice([*post_ids[1:], 998, 999]),
                rng.choice(_REFERENCE_TYPES),
            ),
        ),
        "staged_context_annotations": make_table(
            200,
            lambda: (
                random_post_id(),
                skewed_choice(range(9)),
                skewed_choice(range(9)),
            ),
        ),
        "staged_context_domains": make_table(60, make_context_row),
        "staged_context_entities": make_table(60, make_context_row),
        "staged_conversation_hashtags": make_table(
            400,
            lambda: (
                random_post_id(),
                rng.choice([None, None, None, 4]),
                skewed_choice(_TAGS),
            ),
        ),
        "stored_hashtags": make_table(9, lambda: (rng.choice([*_TAGS[:6], "unused"]),)),
    }
    return tables | {
        "corrected_author_lines": make_corrections(
            tables["author_lines"], random_author_line
        ),
        "corrected_conversation_lines": make_corrections(
            tables["conversation_lines"], random_post_line
        ),
        "erasure_requests": list(enumerate([9, 9, None, 2, 24, 404, 2**63 - 1])),
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_arrow_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return _ARROW_TYPES["timestamp"]
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(f.name, _normalize_arrow_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_equal(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-12)
    return value == wanted
