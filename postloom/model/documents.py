"""JSON schemas for the two document types in an archive: author profiles and posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from postloom.functions import casts
from postloom.functions.text import json_quote, strip_nul
from postloom.model.tables import (
    AUTHORS,
    LANGUAGE_CHARS,
    NAME_CHARS,
    POST_TABLES,
    REFERENCE_TYPE_CHARS,
    URL_CHARS,
    Table,
)
from postloom.operators.shapes import (
    JsonArray,
    JsonField,
    JsonObject,
    Presence,
    JsonScalar,
    JsonString,
)

NULLABLE = Presence.NULLABLE
OPTIONAL = Presence.OPTIONAL

ID = JsonScalar(casts.parse_long)
COUNT = JsonScalar(casts.parse_int)
INSTANT = JsonScalar(casts.parse_timestamp)
FLAG = JsonScalar(casts.parse_flag, read_as=VariantType())
PROBABILITY = JsonScalar(casts.round_probability, read_as=VariantType())

AUTHOR = JsonObject(
    JsonField("id", ID),
    JsonField("name", JsonString(NAME_CHARS, clean=strip_nul)),
    JsonField("username", JsonString(NAME_CHARS), NULLABLE),
    JsonField("description", JsonString(clean=json_quote), NULLABLE),
    JsonField(
        "public_metrics",
        JsonObject(
            JsonField("followers_count", COUNT, NULLABLE),
            JsonField("following_count", COUNT, NULLABLE),
            JsonField("tweet_count", COUNT, NULLABLE),
            JsonField("listed_count", COUNT, NULLABLE),
        ),
    ),
)

_ENGAGEMENT = JsonObject(
    JsonField("retweet_count", COUNT, NULLABLE),
    JsonField("reply_count", COUNT, NULLABLE),
    JsonField("like_count", COUNT, NULLABLE),
    JsonField("quote_count", COUNT, NULLABLE),
)
_SUBJECT = JsonObject(
    JsonField("id", ID),
    JsonField("name", JsonString(NAME_CHARS)),
    JsonField("description", JsonString(), OPTIONAL),
)
_CONTEXTS = JsonArray(
    JsonObject(JsonField("domain", _SUBJECT), JsonField("entity", _SUBJECT))
)
_HASHTAGS = JsonArray(JsonObject(JsonField("tag", JsonString(), NULLABLE)))
_ANNOTATIONS = JsonArray(
    JsonObject(
        JsonField("normalized_text", JsonString()),
        JsonField("type", JsonString()),
        JsonField("probability", PROBABILITY),
    )
)
_URLS = JsonArray(
    JsonObject(
        JsonField("expanded_url", JsonString()),
        JsonField("title", JsonString(), OPTIONAL),
        JsonField("description", JsonString(), OPTIONAL),
    ),
    discarded=lambda link: F.length(link["expanded_url"]) > URL_CHARS,
)
_ENTITIES = JsonObject(
    JsonField("hashtags", _HASHTAGS, OPTIONAL),
    JsonField("annotations", _ANNOTATIONS, OPTIONAL),
    JsonField("urls", _URLS, OPTIONAL),
)
_REFERENCES = JsonArray(
    JsonObject(JsonField("id", ID), JsonField("type", JsonString(REFERENCE_TYPE_CHARS)))
)

POST = JsonObject(
    JsonField("id", ID),
    JsonField("author_id", ID),
    JsonField("text", JsonString()),
    JsonField("possibly_sensitive", FLAG),
    JsonField("lang", JsonString(LANGUAGE_CHARS)),
    JsonField("source", JsonString()),
    JsonField("created_at", INSTANT),
    JsonField("public_metrics", _ENGAGEMENT),
    JsonField("context_annotations", _CONTEXTS, OPTIONAL),
    JsonField("entities", _ENTITIES, OPTIONAL),
    JsonField("referenced_tweets", _REFERENCES, OPTIONAL),
)


@dataclass(frozen=True)
class InputSpec:
    """An input dataset: its JSON schema, target tables and quarantine table for invalid lines."""

    name: str
    shape: JsonObject
    tables: tuple[Table, ...]
    quarantine: str


AUTHOR_INPUT = InputSpec("author_lines", AUTHOR, (AUTHORS,), "rejected_author_lines")
POST_INPUT = InputSpec(
    "conversation_lines", POST, POST_TABLES, "rejected_conversation_lines"
)
INPUTS = (AUTHOR_INPUT, POST_INPUT)
