"""Synthetic author profiles and posts for tests, many of them intentionally invalid."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

ABSENT = object()


def _drop_absent(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_profile_metrics(**overrides) -> dict:
    defaults = {
        "followers_count": 10,
        "following_count": 2,
        "tweet_count": 30,
        "listed_count": 1,
    }
    return _drop_absent(defaults | overrides)


def make_post_metrics(**overrides) -> dict:
    defaults = {"retweet_count": 1, "reply_count": 2, "like_count": 3, "quote_count": 4}
    return _drop_absent(defaults | overrides)


def make_author_line(**overrides) -> str:
    defaults = {"id": "1", "name": "Al", "username": "al", "description": "hi"}
    return json.dumps(
        _drop_absent(defaults | {"public_metrics": make_profile_metrics()} | overrides)
    )


def post(**overrides) -> str:
    defaults = {
        "id": "100",
        "author_id": "1",
        "text": "hello",
        "possibly_sensitive": False,
        "lang": "en",
        "source": "web",
        "created_at": "2024-03-01T06:00:00.000Z",
        "public_metrics": make_post_metrics(),
    }
    return json.dumps(_drop_absent(defaults | overrides))


def tags(*names) -> list[dict]:
    return [_drop_absent({"tag": name}) for name in names]


def make_annotation(**overrides) -> dict:
    return _drop_absent(
        {"normalized_text": "Oslo", "type": "Place", "probability": 0.5} | overrides
    )


def make_context_item(**overrides) -> dict:
    return _drop_absent({"id": "10", "name": "Topic"} | overrides)


def make_context_annotation(**overrides) -> dict:
    return _drop_absent(
        {
            "domain": make_context_item(),
            "entity": make_context_item(id="500", name="Rain"),
        }
        | overrides
    )


def make_url_of_length(n_code_points: int) -> str:
    """Return a URL padded to the given length with an emoji (four UTF-8 bytes, two UTF-16 code units)."""
    return "https://example.com/".ljust(n_code_points, "\N{GRINNING FACE}")


AUTHOR_CASES = [
    (make_author_line(), None),
    (make_author_line(id=2), None),
    (make_author_line(id="-9223372036854775808"), None),
    (make_author_line(id="007", username=None, description=None), None),
    (
        make_author_line(
            id="3", name="A\x00l", description='\x00\x1b"\\\n\x7f é', extra=[1]
        ),
        None,
    ),
    (
        make_author_line(
            id="4", name="\x00" * 9 + "é" * 255, username="u" * 255 + "   "
        ),
        None,
    ),
    (
        make_author_line(
            id="5",
            public_metrics=make_profile_metrics(tweet_count="7", listed_count=None),
        ),
        None,
    ),
    (
        make_author_line(
            id="6",
            description="",
            public_metrics=make_profile_metrics(tweet_count=-(2**31)),
        ),
        None,
    ),
    (f" \t{make_author_line(name='Later copy')} ", None),
    ("", "malformed"),
    ("   ", "malformed"),
    ("null", "malformed"),
    ("17", "malformed"),
    ('"text"', "malformed"),
    ("[]", "malformed"),
    (f"[{make_author_line()}]", "malformed"),
    (make_author_line()[:-1], "malformed"),
    (make_author_line().replace('"', "'"), "malformed"),
    ("{}", "missing_key"),
    (make_author_line(username=ABSENT), "missing_key"),
    (make_author_line(id=ABSENT, ID="1"), "missing_key"),
    (make_author_line(id=None, description=ABSENT), "missing_key"),
    (
        make_author_line(
            id="abc", public_metrics=make_profile_metrics(listed_count=ABSENT)
        ),
        "missing_key",
    ),
    (make_author_line(name=None), "null_value"),
    (make_author_line(public_metrics=None, id="x"), "null_value"),
    (make_author_line(id="9223372036854775808"), "bad_value"),
    (make_author_line(id=2**63), "bad_value"),
    (make_author_line(id=" 7"), "bad_value"),
    (make_author_line(id="7\n"), "bad_value"),
    (make_author_line(id=""), "bad_value"),
    (make_author_line(id=7.0), "bad_value"),
    (make_author_line(id=True), "bad_value"),
    (make_author_line(public_metrics=[make_profile_metrics()]), "bad_value"),
    (make_author_line(public_metrics=""), "bad_value"),
    (
        make_author_line(
            public_metrics=make_profile_metrics(followers_count=2**31), username="\x00"
        ),
        "bad_value",
    ),
    (
        make_author_line(public_metrics=make_profile_metrics(followers_count="1.2M")),
        "bad_value",
    ),
    (make_author_line(username="a\x00", name="n" * 256), "nul_char"),
    (make_author_line(name="n" * 256), "too_long"),
    (make_author_line(username="u" * 255 + "\t"), "too_long"),
]

POST_CASES = [
    (post(), None),
    (post(id=101, author_id=9, text="", lang="en     "), None),
    (
        post(id="102", entities=None, context_annotations=None, referenced_tweets=None),
        None,
    ),
    (
        post(id="103", entities={"hashtags": [], "urls": None}, referenced_tweets=[]),
        None,
    ),
    (post(id="104", entities={"hashtags": tags(None, "", "a", "A", "a", None)}), None),
    (post(id="105", created_at="2024-02-29T23:59:59.123456-09:30"), None),
    (
        post(
            id="106",
            public_metrics=make_post_metrics(like_count=None, reply_count="2147483647"),
        ),
        None,
    ),
    (
        post(
            entities={
                "annotations": [
                    make_annotation(probability=p) for p in (0.5005, -9.9994, 1)
                ]
            }
        ),
        None,
    ),
    (
        post(
            entities={
                "annotations": [
                    make_annotation(probability=p) for p in (5e-05, -0.0005)
                ]
            }
        ),
        None,
    ),
    (
        post(
            entities={
                "urls": [{"expanded_url": make_url_of_length(n)} for n in (2049, 2048)]
            }
        ),
        None,
    ),
    (
        post(
            entities={
                "urls": [{"expanded_url": make_url_of_length(2049), "title": "\x00"}]
            }
        ),
        None,
    ),
    (
        post(
            entities={"urls": [{"expanded_url": "u".ljust(2049)}], "mentions": "\x00"}
        ),
        None,
    ),
    (
        post(
            context_annotations=[
                make_context_annotation(entity=make_context_item(name="n".ljust(300)))
            ]
        ),
        None,
    ),
    (post(referenced_tweets=[{"id": 101, "type": "quoted".ljust(30)}]), None),
    (post()[:40], "malformed"),
    (post(entities={"hashtags": tags("a")})[:-3], "malformed"),
    (post(source=ABSENT), "missing_key"),
    (post(public_metrics={}), "missing_key"),
    (post(entities={"hashtags": tags("a", ABSENT)}, text=None), "missing_key"),
    (post(entities={"urls": [{"title": "t"}]}, referenced_tweets="x"), "missing_key"),
    (
        post(
            context_annotations=[
                make_context_annotation(),
                make_context_annotation(entity=ABSENT),
            ]
        ),
        "missing_key",
    ),
    (
        post(
            context_annotations=[
                make_context_annotation(domain=make_context_item(name=ABSENT))
            ]
        ),
        "missing_key",
    ),
    (post(possibly_sensitive=None), "null_value"),
    (post(entities={"urls": [{"expanded_url": None}]}), "null_value"),
    (
        post(entities={"annotations": [make_annotation(probability=None)]}, id="x"),
        "null_value",
    ),
    (post(context_annotations=[make_context_annotation(domain=None)]), "null_value"),
    (post(referenced_tweets=[{"id": None, "type": "quoted"}]), "null_value"),
    (post(possibly_sensitive="true"), "bad_value"),
    (post(possibly_sensitive=0), "bad_value"),
    (post(created_at="2024-02-30T00:00:00Z"), "bad_value"),
    (post(created_at="2024-03-01T06:00:00"), "bad_value"),
    (post(created_at="2024-03-01"), "bad_value"),
    (post(created_at=1709272800), "bad_value"),
    (
        post(entities={"annotations": [make_annotation(probability=9.9995)]}),
        "bad_value",
    ),
    (post(entities={"annotations": [make_annotation(probability="0.5")]}), "bad_value"),
    (post(entities={"annotations": [make_annotation(probability=1e300)]}), "bad_value"),
    (post(public_metrics=make_post_metrics(like_count=1.0)), "bad_value"),
    (post(entities=[]), "bad_value"),
    (
        post(entities={"hashtags": {"tag": "a"}, "urls": [{"expanded_url": "u"}]}),
        "bad_value",
    ),
    (post(referenced_tweets="", lang="long"), "bad_value"),
    (post(referenced_tweets=[{"id": "1.5e+18", "type": "quoted"}]), "bad_value"),
    (
        post(
            context_annotations=[
                make_context_annotation(domain=[make_context_item()]),
                make_context_annotation(),
            ]
        ),
        "bad_value",
    ),
    (post(text="a\x00", lang="zh-CN"), "nul_char"),
    (post(entities={"hashtags": tags("\x00")}), "nul_char"),
    (
        post(entities={"urls": [{"expanded_url": "u", "description": "\x00"}]}),
        "nul_char",
    ),
    (
        post(
            context_annotations=[
                make_context_annotation(entity=make_context_item(description="\x00"))
            ]
        ),
        "nul_char",
    ),
    (post(lang="zh-CN"), "too_long"),
    (post(lang=" und"), "too_long"),
    (post(referenced_tweets=[{"id": "1", "type": "t" * 21}]), "too_long"),
    (
        post(
            context_annotations=[
                make_context_annotation(domain=make_context_item(name="n" * 256))
            ]
        ),
        "too_long",
    ),
]


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Build a DataFrame of lines numbered from 1, reversed so that ordering must rely on ``seq``."""
    return spark.createDataFrame(
        list(enumerate(lines, 1))[::-1], "seq bigint, line string"
    )


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a JSON Lines file, gzip-compressed if the path ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)
