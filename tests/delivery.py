"""A small synthetic delivery and the expected rows of the ten tables published from it."""

from __future__ import annotations

import datetime
from decimal import Decimal

from postloom.model.tables import ALL_TABLES
from postloom.sources.warehouse import Snapshot
from tests.datasets import collect_sorted_rows
from tests.samples import (
    make_author_line,
    make_context_annotation,
    post,
    make_annotation,
    make_context_item,
    tags,
    make_url_of_length,
)

AUTHOR_LINES = [
    make_author_line(name="Al\x00ex", description='say "hi"\né\x1b'),
    make_author_line(id="2", name="Bo", description=None),
    make_author_line(name="Later copy"),
    make_author_line(id=3, name="Cy", username=None, description=""),
]
INVALID_POST_LINE = post(id="999", lang=None, entities={"hashtags": tags("lost")})
POST_LINES = [
    post(
        text="first",
        entities={
            "hashtags": tags("Spark", "Spark", "data", None),
            "annotations": [make_annotation(probability=0.5005)],
            "urls": [
                {"expanded_url": make_url_of_length(2049)},
                {"expanded_url": "a", "title": "A"},
            ],
        },
        context_annotations=[
            make_context_annotation(domain=make_context_item(description="Topics"))
        ],
        referenced_tweets=[
            {"id": "999", "type": "replied_to"},
            {"id": "102", "type": "quoted"},
        ],
    ),
    post(id="101", author_id="9", text="bare", possibly_sensitive=True, lang="und  "),
    INVALID_POST_LINE,
    post(
        author_id="8",
        text="later copy",
        created_at="2024-03-01T05:00:00Z",
        entities={"hashtags": tags("spark", "data", None)},
        context_annotations=[
            make_context_annotation(
                domain=make_context_item(name="Renamed"),
                entity=make_context_item(id=500, description="too late"),
            )
        ],
        referenced_tweets=[{"id": "101", "type": "retweeted"}],
    ),
    post(
        id=102,
        author_id="2",
        text="last",
        created_at="2024-03-01T08:00:00+02:00",
        entities={
            "annotations": [make_annotation(probability=0.9995)],
            "urls": [{"expanded_url": make_url_of_length(2048), "description": ""}],
        },
        referenced_tweets=[{"id": "102", "type": "replied_to"}],
    ),
]

_POST_CREATED_AT = datetime.datetime(2024, 3, 1, 6, tzinfo=datetime.UTC)
EXPECTED_PUBLISHED_ROWS = {
    "authors": [
        (1, "Alex", "al", '"say \\"hi\\"\\né\\u001b"', 10, 2, 30, 1),
        (2, "Bo", "al", "null", 10, 2, 30, 1),
        (3, "Cy", None, '""', 10, 2, 30, 1),
        (9, None, None, None, None, None, None, None),
    ],
    "conversations": [
        (100, 1, "first", False, "en", "web", 1, 2, 3, 4, _POST_CREATED_AT),
        (101, 9, "bare", True, "und", "web", 1, 2, 3, 4, _POST_CREATED_AT),
        (102, 2, "last", False, "en", "web", 1, 2, 3, 4, _POST_CREATED_AT),
    ],
    "annotations": [
        (1, 100, "Oslo", "Place", Decimal("0.501")),
        (2, 102, "Oslo", "Place", Decimal("1.000")),
    ],
    "links": [(1, 100, "a", "A", None), (2, 102, make_url_of_length(2048), None, "")],
    "conversation_references": [
        (2, 100, 102, "quoted"),
        (3, 100, 101, "retweeted"),
        (4, 102, 102, "replied_to"),
    ],
    "context_annotations": [(1, 100, 10, 500), (2, 100, 10, 500)],
    "context_domains": [(10, "Topic", "Topics")],
    "context_entities": [(500, "Rain", None)],
    "conversation_hashtags": [
        (row_id, 100, hashtag_id)
        for row_id, hashtag_id in enumerate([1, 1, 3, None, 5, 3, None], 1)
    ],
    "hashtags": [(1, "Spark"), (3, "data"), (4, None), (5, "spark"), (7, None)],
}


def read_published_rows(snapshot: Snapshot) -> dict[str, list[tuple]]:
    """Read the ten published tables in the same format as ``EXPECTED_PUBLISHED_ROWS``."""
    return {
        table.name: collect_sorted_rows(snapshot.read(table.name))
        for table in ALL_TABLES
    }
