"""Test schema validation and type conversion of input lines. Invalid lines are synthetic."""

from __future__ import annotations

import datetime
import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postloom.functions import casts, text
from postloom.model.documents import AUTHOR, INPUTS, POST
from postloom.operators.parsing import decode_lines, parse_lines
from postloom.quality.census import profile_json_keys
from postloom.quality.queries import json_key_census
from tests.datasets import collect_sorted_rows, run_sql
from tests.samples import AUTHOR_CASES, POST_CASES, make_lines_df, post

few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)


def apply_converter(spark, converter, values: list[str | None]) -> list:
    result_df = make_lines_df(spark, values).select("seq", converter(F.col("line")))
    return [value for _, value in collect_sorted_rows(result_df)]


@pytest.mark.parametrize(
    ("shape", "cases"), [(AUTHOR, AUTHOR_CASES), (POST, POST_CASES)]
)
@pytest.mark.parametrize("ansi", [True, False])
def test_reports_first_validation_error_per_line(spark, configure, shape, cases, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    parsed_df = parse_lines(make_lines_df(spark, [line for line, _ in cases]), shape)
    results = collect_sorted_rows(
        parsed_df.selectExpr("seq", "line", "reason", "doc IS NULL")
    )
    assert [row[1:] for row in results] == [
        (line if reason else None, reason, bool(reason)) for line, reason in cases
    ]


def test_rejects_nan_and_invalid_array_elements_instead_of_partially_loading(spark):
    lines = [
        post(text=float("nan")),
        post(referenced_tweets=[7]),
        post(referenced_tweets=[None]),
    ]
    reasons = collect_sorted_rows(
        parse_lines(make_lines_df(spark, lines), POST).select("seq", "reason")
    )
    assert reasons == [(1, "malformed"), (2, "bad_value"), (3, "bad_value")]


def test_invalid_nested_field_does_not_affect_other_fields(spark):
    line = post(
        entities={"hashtags": "x", "urls": [{"expanded_url": "u"}]}, public_metrics=[{}]
    )
    decoded_df = decode_lines(make_lines_df(spark, [line, line[:-1]]), POST)
    result_df = decoded_df.select("seq", "raw.id", "raw.entities.urls.expanded_url")
    assert collect_sorted_rows(result_df) == [(1, "100", ["u"]), (2, None, None)]


@few_examples
@given(st.lists(st.text(), min_size=30))
def test_json_quote_matches_json_dumps(spark, texts):
    texts = [*texts, None, "null", "\\n", " ", *map(chr, range(0x82))]
    expected = [json.dumps(value, ensure_ascii=False) for value in texts]
    assert apply_converter(spark, text.json_quote, texts) == expected


def test_round_probability_rounds_half_away_from_zero(spark):
    numbers = [str(Decimal(n) / 10_000) for n in range(-99_985, 99_990, 10)] + [
        "5.005e-1",
        "1E0",
    ]
    expected = [
        Decimal(number).quantize(Decimal("0.001"), ROUND_HALF_UP) for number in numbers
    ]
    rounded = apply_converter(
        spark, lambda line: casts.round_probability(F.parse_json(line)), numbers
    )
    assert rounded == expected


def test_parse_timestamp_requires_valid_datetime_with_utc_offset(spark):
    valid = [
        "2024-02-29T23:59:59.999999Z",
        "2024-03-01T00:30:00+05:45",
        "2024-03-01T00:30:00-0130",
        "2024-03-01T00:30+02",
    ]
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-03-01T25:00:00Z",
        "2024-03-01T00:00:00 UTC",
        "now",
        "",
    ]
    expected = [*map(datetime.datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert apply_converter(spark, casts.parse_timestamp, valid + invalid) == expected


def test_fold_case_uses_default_unicode_lowercasing(spark):
    words = ["İSTANBUL", "ΟΔΟΣ", "Straße", "TITLE", "Ǆ", "É ", ""]
    assert apply_converter(spark, text.fold_case, words) == [
        word.lower() for word in words
    ]


def test_key_profile_counts_keys_at_any_depth(spark):
    lines = [
        '{"id": null, "x": [[{"y": 1}, {"y": null}], {"y": {"z": "{\\"no\\": 1}"}}]}',
        ' {"\\u0069d": 1, "ID": 2, "": {"": 3}}',
        '[{"id": 1}]',
        '{"id": NaN}',
        '{"id": 1',
    ]
    assert collect_sorted_rows(
        profile_json_keys(make_lines_df(spark, lines), AUTHOR)
    ) == [
        ("", 1, 1, 0, False),
        (".", 1, 1, 0, False),
        ("ID", 1, 1, 0, False),
        ("id", 2, 2, 1, True),
        ("x", 1, 1, 0, False),
        ("x.y", 1, 3, 1, False),
        ("x.y.z", 1, 1, 0, False),
    ]


@pytest.mark.parametrize("folder", ["typical_dir", "awkward_dir", "empty_dir"])
def test_key_profile_matches_python_traversal(spark, request, folder):
    def walk_json(value, path):
        for item in value if isinstance(value, list) else []:
            yield from walk_json(item, path)
        for key, child in value.items() if isinstance(value, dict) else []:
            yield ".".join([*path, key]), child
            yield from walk_json(child, [*path, key])

    data_dir = request.getfixturevalue(folder)
    line_counts = Counter()
    value_counts = Counter()
    null_counts = Counter()
    for source in INPUTS:
        objects_sql = f"SELECT line FROM {source.name} WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'"
        for (line,) in collect_sorted_rows(run_sql(data_dir, objects_sql)):
            entries = [
                ((source.name, path), value)
                for path, value in walk_json(json.loads(line), [])
            ]
            line_counts.update({key for key, _ in entries})
            value_counts.update(key for key, _ in entries)
            null_counts.update(key for key, value in entries if value is None)
    expected = [
        (*key, line_counts[key], value_counts[key], null_counts[key])
        for key in sorted(line_counts)
    ]
    assert (
        collect_sorted_rows(json_key_census(spark, data_dir).drop("is_known"))
        == expected
    )
