"""Strict casts for JSON values. Invalid input yields null instead of raising an error.

Spark's built-in casts are lenient: they accept `` 7``, ``yes`` and timestamps without a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(?<=T\d\d:\d\d)(?!:)"


def parse_long(text: Column) -> Column:
    """Parse a string as a signed 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse a string as a signed 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset."""
    with_seconds = F.regexp_replace(text, _MISSING_SECONDS_PATTERN, ":00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), timestamp)


def parse_flag(value: Column) -> Column:
    """Parse a variant containing a JSON boolean. Strings and numbers yield null."""
    json_literal = F.to_json(value)
    return F.when(json_literal == "false", False).when(json_literal == "true", True)


def round_probability(value: Column) -> Column:
    """Round a variant containing a JSON number to three decimal places, half away from zero.

    Rounding uses the decimal text because, as a binary float, 0.5005 is just below the midpoint.
    """
    return F.to_json(value).try_cast("decimal(4,3)")
