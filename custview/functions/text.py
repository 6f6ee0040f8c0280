"""Text tests that know Unicode white space; ``trim`` alone knows only the space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# The characters that XML 1.0 can't hold, not even escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# From the first to the last character that is no white space, or else the empty end of the text.
_UNPADDED = r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?|\z"


def trimmed(text: Column) -> Column:
    """The text without the white space at both ends."""
    return F.regexp_extract(text, _UNPADDED, 0)


def has_text(text: Column) -> Column:
    """False for null, empty and white-space-only text; never null."""
    # Nearly all values start with a visible ASCII character, and then needn't be decoded at all.
    return text.isNotNull() & (
        text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")
    )


def words(text: Column) -> Column:
    """The maximal runs of Unicode letters in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def replace_invalid_xml_chars(text: Column) -> Column:
    """The text with U+FFFD in place of each character that XML can't hold."""
    return F.regexp_replace(text, _INVALID_XML_CHARS, REPLACEMENT_CHAR)
