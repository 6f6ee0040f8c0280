"""Strict parsing of JSON payloads and the form-encoded keys they contain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custview.functions.text import REPLACEMENT_CHAR

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_member(payload: Column, name: str) -> Column:
    """Extract a top-level member as a variant; return null unless the payload is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the payload
    is wrapped in an array with a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(payload)
    wrapped_json = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{name}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    members = F.from_json(
        wrapped_json, f"array<struct<`{name}`: variant>>", _STRICT_JSON_OPTIONS
    )[name]

    def extract_if_sentinel_matches(pair: Column) -> Column:
        return F.when(F.get(pair, 1).try_cast("bigint") == sentinel, F.get(pair, 0))

    # Transform a single-element array so the JSON is parsed only once.
    return F.transform(F.array(members), extract_if_sentinel_matches)[0]


def json_string(value: Column, path: str = "$") -> Column:
    """Return the string at ``path`` in a variant, or null for any other type."""
    is_string = (
        F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING"
    )
    return F.when(is_string, F.try_variant_get(value, path, "string"))


def json_elements(value: Column) -> Column:
    """Return the elements of a variant array, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def form_decoded(text: Column) -> Column:
    """Decode form-encoded text (``+`` is a space); return null for incomplete percent escapes or invalid UTF-8."""
    escapes_complete = ~text.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder replaces invalid bytes with U+FFFD, so mask any already in the input before checking for it.
    masked_text = F.regexp_replace(text, f"(?i)%EF%BF%BD|{REPLACEMENT_CHAR}", "_")
    return F.when(
        escapes_complete & ~F.try_url_decode(masked_text).contains(REPLACEMENT_CHAR),
        F.try_url_decode(text),
    )
