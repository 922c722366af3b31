"""Column expressions for strings. Lengths are measured in code points."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\x00"

# JSON escapes for characters below U+0020: five have short forms, the rest use lowercase hex.
_SHORT_ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r"}
_CONTROL_ESCAPES = {
    chr(code): f"\\u{code:04x}" for code in range(0x20)
} | _SHORT_ESCAPES


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def strip_nul(text: Column) -> Column:
    """Remove every U+0000, which relational databases cannot store."""
    return _replace(text, NUL, "")


def json_quote(text: Column) -> Column:
    """Encode a string as a JSON literal without escaping non-ASCII. Null is encoded as ``null``.

    ``to_json`` is not equivalent, because it emits uppercase hex escapes.
    """
    quote_escaped = _replace(_replace(text, "\\", "\\\\"), '"', '\\"')
    fully_escaped = quote_escaped
    for character, escape in _CONTROL_ESCAPES.items():
        fully_escaped = _replace(fully_escaped, character, escape)
    body = F.when(text.rlike(r"[\x00-\x1f]"), fully_escaped).otherwise(quote_escaped)
    return F.coalesce(F.concat(F.lit('"'), body, F.lit('"')), F.lit("null"))


def exceeds_max_chars(text: Column, max_chars: int) -> Column:
    """Return whether a string is longer than ``max_chars``, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_chars


def fold_case(text: Column) -> Column:
    """Lowercase a string using Unicode's default rules, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def url_host(url: Column) -> Column:
    """Return the lowercase host of an HTTP(S) URL without user, port or ``www.``, else ``''``.

    Unlike ``parse_url``, this parses only the authority, so it tolerates malformed paths.
    """
    authority = F.regexp_extract(url, r"(?i)\Ahttps?://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]+\z", "")
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lowercase_host, r"\Awww\.", "")
