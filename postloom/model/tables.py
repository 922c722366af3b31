"""Definitions of the ten tables: columns, keys and source paths in the input documents."""

from __future__ import annotations

from dataclasses import dataclass

# Maximum lengths of string columns, in code points.
LANGUAGE_CHARS = 3
REFERENCE_TYPE_CHARS = 20
NAME_CHARS = 255
URL_CHARS = 2048


@dataclass(frozen=True)
class Field:
    """A column. ``source`` is its dotted path in the document or array element, if it has one."""

    name: str
    type: str
    source: str | None = None
    required: bool = False
    unique: bool = False
    references: str | None = None
    max_chars: int | None = None
    drops_long_rows: bool = False
    staging_only: bool = False


@dataclass(frozen=True)
class Table:
    """A table keyed by ``id``, with one row per document or per element of its ``array``."""

    name: str
    fields: tuple[Field, ...]
    array: str | None = None

    def path_of(self, field: Field) -> str:
        """Return a field's dotted source path from the document root."""
        return f"{self.array}.{field.source}" if self.array else field.source

    @property
    def is_serial(self) -> bool:
        """Whether ids are surrogate keys generated in load order, not read from the input."""
        return self.fields[0].source is None

    @property
    def published_fields(self) -> list[Field]:
        """The fields that remain after the repair step, excluding staging-only fields."""
        return [field for field in self.fields if not field.staging_only]

    @property
    def source_fields(self) -> list[Field]:
        """The fields that are read from the input."""
        return [field for field in self.fields if field.source]

    @property
    def columns(self) -> list[str]:
        """The names of the published columns."""
        return [field.name for field in self.published_fields]

    @property
    def schema(self) -> str:
        """The published schema as Spark DDL."""
        return ", ".join(
            f"{field.name} {field.type}" for field in self.published_fields
        )

    @property
    def staged_name(self) -> str:
        """The name of the staging table used between the load and repair steps."""
        return f"staged_{self.name}"

    @property
    def staged_schema(self) -> str:
        """The staging schema as Spark DDL: all fields, then the row's position in the input."""
        position_columns = (
            ["seq bigint", "pos int"]
            if self.array and not self.is_serial
            else ["seq bigint"]
        )
        return ", ".join(
            [f"{field.name} {field.type}" for field in self.fields] + position_columns
        )


_SERIAL_ID = Field("id", "bigint", required=True)
_CONVERSATION_ID = Field(
    "conversation_id", "bigint", required=True, references="conversations"
)

AUTHORS = Table(
    "authors",
    (
        Field("id", "bigint", "id", required=True),
        Field("name", "string", "name", max_chars=NAME_CHARS),
        Field("username", "string", "username", max_chars=NAME_CHARS),
        Field("description", "string", "description"),
        Field("follower_count", "int", "public_metrics.followers_count"),
        Field("following_count", "int", "public_metrics.following_count"),
        Field("tweet_count", "int", "public_metrics.tweet_count"),
        Field("listed_count", "int", "public_metrics.listed_count"),
    ),
)

CONVERSATIONS = Table(
    "conversations",
    (
        Field("id", "bigint", "id", required=True),
        Field("author_id", "bigint", "author_id", required=True, references="authors"),
        Field("content", "string", "text", required=True),
        Field("possibly_sensitive", "boolean", "possibly_sensitive", required=True),
        Field("language", "string", "lang", required=True, max_chars=LANGUAGE_CHARS),
        Field("source", "string", "source", required=True),
        Field("retweet_count", "int", "public_metrics.retweet_count"),
        Field("reply_count", "int", "public_metrics.reply_count"),
        Field("like_count", "int", "public_metrics.like_count"),
        Field("quote_count", "int", "public_metrics.quote_count"),
        Field("created_at", "timestamp", "created_at", required=True),
    ),
)

ANNOTATIONS = Table(
    "annotations",
    (
        _SERIAL_ID,
        _CONVERSATION_ID,
        Field("value", "string", "normalized_text", required=True),
        Field("type", "string", "type", required=True),
        Field("probability", "decimal(4,3)", "probability", required=True),
    ),
    array="entities.annotations",
)

LINKS = Table(
    "links",
    (
        _SERIAL_ID,
        _CONVERSATION_ID,
        Field(
            "url",
            "string",
            "expanded_url",
            required=True,
            max_chars=URL_CHARS,
            drops_long_rows=True,
        ),
        Field("title", "string", "title"),
        Field("description", "string", "description"),
    ),
    array="entities.urls",
)

REFERENCES = Table(
    "conversation_references",
    (
        _SERIAL_ID,
        _CONVERSATION_ID,
        Field("parent_id", "bigint", "id", required=True, references="conversations"),
        Field("type", "string", "type", required=True, max_chars=REFERENCE_TYPE_CHARS),
    ),
    array="referenced_tweets",
)

CONTEXT_ANNOTATIONS = Table(
    "context_annotations",
    (
        _SERIAL_ID,
        _CONVERSATION_ID,
        Field(
            "context_domain_id",
            "bigint",
            "domain.id",
            required=True,
            references="context_domains",
        ),
        Field(
            "context_entity_id",
            "bigint",
            "entity.id",
            required=True,
            references="context_entities",
        ),
    ),
    array="context_annotations",
)

CONTEXT_DOMAINS = Table(
    "context_domains",
    (
        Field("id", "bigint", "domain.id", required=True),
        Field("name", "string", "domain.name", required=True, max_chars=NAME_CHARS),
        Field("description", "string", "domain.description"),
    ),
    array="context_annotations",
)

CONTEXT_ENTITIES = Table(
    "context_entities",
    (
        Field("id", "bigint", "entity.id", required=True),
        Field("name", "string", "entity.name", required=True, max_chars=NAME_CHARS),
        Field("description", "string", "entity.description"),
    ),
    array="context_annotations",
)

CONVERSATION_HASHTAGS = Table(
    "conversation_hashtags",
    (
        _SERIAL_ID,
        _CONVERSATION_ID,
        Field("hashtag_id", "bigint", references="hashtags"),
        Field("tag", "string", "tag", staging_only=True),
    ),
    array="entities.hashtags",
)

HASHTAGS = Table("hashtags", (_SERIAL_ID, Field("tag", "string", unique=True)))

CHILD_TABLES = (
    ANNOTATIONS,
    LINKS,
    REFERENCES,
    CONTEXT_ANNOTATIONS,
    CONVERSATION_HASHTAGS,
)
CONTEXT_DICTIONARIES = (CONTEXT_DOMAINS, CONTEXT_ENTITIES)
POST_TABLES = (CONVERSATIONS, *CONTEXT_DICTIONARIES, *CHILD_TABLES)
STAGED_TABLES = (AUTHORS, *POST_TABLES)
# Dependency order: every table comes after the tables it references.
ALL_TABLES = (HASHTAGS, *STAGED_TABLES)

# Name of the per-post row count column for each child table.
CHILD_COUNT_COLUMNS = {
    ANNOTATIONS: "n_annotations",
    LINKS: "n_links",
    REFERENCES: "n_references",
    CONTEXT_ANNOTATIONS: "n_contexts",
    CONVERSATION_HASHTAGS: "n_hashtags",
}

ENGAGEMENT_COUNT_COLUMNS = ("retweet_count", "reply_count", "like_count", "quote_count")
PROFILE_COUNT_COLUMNS = (
    "follower_count",
    "following_count",
    "tweet_count",
    "listed_count",
)

# Post reference types, as defined by the platform.
REPOST = "retweeted"
REPLY = "replied_to"
QUOTE = "quoted"
