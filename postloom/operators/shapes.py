"""Declarative JSON schemas that generate Spark validation and conversion expressions.

Each ``JsonShape`` provides the schema for ``from_json`` and three expressions:

* ``value_fault`` validates the values parsed by ``from_json``. It runs on every line.
* ``structure_fault`` validates the document as a variant, the only representation that
  distinguishes a missing key from a null or wrongly typed value. It is needed only for rows
  flagged by ``value_fault``.
* ``stored`` converts the parsed values to their storage representation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, IntEnum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from postloom.functions.text import NUL, exceeds_max_chars


class RejectReason(IntEnum):
    """Why an input line is rejected. If several reasons apply, the lowest code is reported."""

    MALFORMED = 1
    MISSING_KEY = 2
    NULL_VALUE = 3
    BAD_VALUE = 4
    NUL_CHAR = 5
    TOO_LONG = 6


# Placeholder reject reason for a non-optional key that was parsed as null.
UNDECIDED = len(RejectReason) + 1

_VARIANT_MAP_TYPE = "map<string,variant>"
_VARIANT_ARRAY_TYPE = "array<variant>"


class Presence(Enum):
    """Whether a key may be missing or null."""

    REQUIRED = auto()
    NULLABLE = auto()
    OPTIONAL = auto()


def _min_reject_reason(reasons: list[Column]) -> Column:
    if not reasons:
        return F.lit(None).cast("int")
    return reasons[0] if len(reasons) == 1 else F.least(*reasons)


def is_object(variant: Column) -> Column:
    """Return whether a variant holds a JSON object."""
    return F.try_variant_get(variant, "$", _VARIANT_MAP_TYPE).isNotNull()


def _validate_container(
    variant: Column, container_type: str, validate: Callable[[Column], Column]
) -> Column:
    """Cast a variant and validate its content. Using a lambda evaluates the cast only once."""

    def validate_content(content: Column) -> Column:
        return F.when(content.isNull(), RejectReason.BAD_VALUE.value).otherwise(
            validate(content)
        )

    return F.transform(
        F.array(F.try_variant_get(variant, "$", container_type)), validate_content
    )[0]


class JsonShape:
    """Base class for the schema of a JSON value. Subclasses override the relevant methods."""

    def read_type(self) -> DataType:
        """Return the Spark type that ``from_json`` parses the value as."""
        return StringType()

    def value_fault(self, raw: Column) -> Column:
        """Return the lowest reject reason for a non-null value parsed by ``from_json``."""
        raise NotImplementedError

    def structure_fault(self, variant: Column) -> Column:
        """Return the lowest reject reason for the keys and containers of a non-null variant."""
        return _min_reject_reason([])

    def stored(self, raw: Column) -> Column:
        """Return the typed and cleaned form of a valid value."""
        raise NotImplementedError

    def is_null(self, raw: Column) -> Column:
        """Return whether the value parsed by ``from_json`` is missing or null."""
        if isinstance(self.read_type(), VariantType):
            return raw.isNull() | F.is_variant_null(raw)
        return raw.isNull()

    @property
    def members(self) -> dict[str, JsonShape]:
        """The shapes of all nested fields, keyed by dotted path. Arrays add no path segment."""
        return {}


@dataclass(frozen=True)
class JsonScalar(JsonShape):
    """A scalar that is valid if ``convert`` returns a non-null result."""

    convert: Callable[[Column], Column]
    read_as: DataType = StringType()

    def read_type(self) -> DataType:
        return self.read_as

    def value_fault(self, raw: Column) -> Column:
        return F.when(self.convert(raw).isNull(), RejectReason.BAD_VALUE.value)

    def stored(self, raw: Column) -> Column:
        return self.convert(raw)


@dataclass(frozen=True)
class JsonString(JsonShape):
    """A string. U+0000 is allowed only with a ``clean`` function, which must remove it."""

    max_chars: int | None = None
    clean: Callable[[Column], Column] | None = None

    def cleaned(self, raw: Column) -> Column:
        """Apply ``clean``, if set. The length limit applies to the cleaned text."""
        return self.clean(raw) if self.clean else raw

    def value_fault(self, raw: Column) -> Column:
        reasons = []
        if not self.clean:
            reasons.append(F.when(raw.contains(NUL), RejectReason.NUL_CHAR.value))
        if self.max_chars:
            too_long = exceeds_max_chars(self.cleaned(raw), self.max_chars)
            reasons.append(F.when(too_long, RejectReason.TOO_LONG.value))
        return _min_reject_reason(reasons)

    def stored(self, raw: Column) -> Column:
        text = self.cleaned(raw)
        return F.substring(text, 1, self.max_chars) if self.max_chars else text


@dataclass(frozen=True)
class JsonField:
    """A named field of a JSON object."""

    name: str
    shape: JsonShape
    presence: Presence = Presence.REQUIRED

    def value_fault(self, parent: Column) -> Column:
        """Return the lowest reject reason for this field of a struct."""
        raw = parent[self.name]
        null_reason = None if self.presence is Presence.OPTIONAL else UNDECIDED
        return F.when(raw.isNotNull(), self.shape.value_fault(raw)).otherwise(
            null_reason
        )

    def structure_fault(self, parent: Column) -> Column:
        """Return the lowest reject reason for this field of a map of variants."""
        variant = parent[self.name]
        missing_reason = (
            None
            if self.presence is Presence.OPTIONAL
            else RejectReason.MISSING_KEY.value
        )
        null_reason = (
            RejectReason.NULL_VALUE.value
            if self.presence is Presence.REQUIRED
            else None
        )
        return (
            F.when(variant.isNull(), missing_reason)
            .when(F.is_variant_null(variant), null_reason)
            .otherwise(self.shape.structure_fault(variant))
        )


class JsonObject(JsonShape):
    """An object with the given keys. Any other key is ignored."""

    def __init__(self, *keys: JsonField) -> None:
        self.keys = keys

    def read_type(self) -> StructType:
        return StructType(
            [StructField(key.name, key.shape.read_type()) for key in self.keys]
        )

    def value_fault(self, raw: Column) -> Column:
        return _min_reject_reason([key.value_fault(raw) for key in self.keys])

    def structure_fault(self, variant: Column) -> Column:
        return _validate_container(
            variant,
            _VARIANT_MAP_TYPE,
            lambda obj: _min_reject_reason(
                [key.structure_fault(obj) for key in self.keys]
            ),
        )

    def stored(self, raw: Column) -> Column:
        return F.struct(
            *(key.shape.stored(raw[key.name]).alias(key.name) for key in self.keys)
        )

    @property
    def members(self) -> dict[str, JsonShape]:
        return {key.name: key.shape for key in self.keys} | {
            f"{key.name}.{path}": shape
            for key in self.keys
            for path, shape in key.shape.members.items()
        }


@dataclass(frozen=True)
class JsonArray(JsonShape):
    """An array. Elements matching ``discarded`` are dropped later and skip value validation."""

    element: JsonShape
    discarded: Callable[[Column], Column] | None = None

    def read_type(self) -> DataType:
        return ArrayType(self.element.read_type())

    def value_fault(self, raw: Column) -> Column:
        def validate_item(item: Column) -> Column:
            reason = F.when(item.isNull(), UNDECIDED)
            if self.discarded:
                reason = reason.when(self.discarded(item), None)
            return reason.otherwise(self.element.value_fault(item))

        return F.array_min(F.transform(raw, validate_item))

    def structure_fault(self, variant: Column) -> Column:
        validate_item = self.element.structure_fault
        return _validate_container(
            variant,
            _VARIANT_ARRAY_TYPE,
            lambda items: F.array_min(F.transform(items, validate_item)),
        )

    def stored(self, raw: Column) -> Column:
        return F.transform(raw, self.element.stored)

    @property
    def members(self) -> dict[str, JsonShape]:
        return self.element.members
