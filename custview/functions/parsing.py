"""Strict parsers from raw strings to typed values; invalid input returns null.

Casts alone are too lenient (they accept ``' 7'``, ``'1d'`` or ``'2024-01-05T10:00'``), so input is
validated with a regex before casting. This also keeps invalid values cheap: a failed ``try_cast``
builds an exception internally, which costs as much as thousands of valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custview.functions.text import trimmed

AMOUNT_TYPE = "decimal(18,2)"

_AMOUNT_DIGITS = 18
_MAX_ID = str(2**63 - 1)

_PADDING = r"\p{IsWhite_Space}*+"
_ID = r"\A0*[0-9]{1,19}\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_RATING = rf"\A{_PADDING}\+?0*+([1-5]){_PADDING}\z"
_PLAIN_AMOUNT = r"\A[1-9][0-9]*+\.?[0-9]*+\z"
_POSITIVE_NUMBER = (
    rf"\A{_PADDING}\+?(?=[0.]*+[1-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)?{_PADDING}\z"
)
_EXPONENT = r"[eE]([+-]?[0-9]+)"


def parse_id(text: Column) -> Column:
    """Parse an id that consists only of ASCII digits and fits in a signed 64-bit integer."""
    max_digits = len(_MAX_ID)
    fits_bigint = (F.octet_length(text) < max_digits) | (
        F.right(text, F.lit(max_digits)) <= _MAX_ID
    )
    return F.when(text.rlike(_ID) & fits_bigint, text.try_cast("bigint"))


def parse_padded_id(text: Column) -> Column:
    """Parse an id with optional surrounding whitespace, which is common in XML element text."""
    return F.coalesce(parse_id(text), parse_id(trimmed(text)))


def parse_rating(text: Column) -> Column:
    """Parse an integer from 1 to 5; surrounding whitespace, a plus sign and leading zeros are allowed."""
    return F.when(
        text.rlike(_RATING), F.regexp_extract(text, _RATING, 1).try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date; zero-padding of the month and day is optional."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a positive decimal, rounded half up to cents; surrounding whitespace and an exponent are allowed."""
    # Rescaling 1e-999999999 would stall a task, so exponents too extreme for the mantissa to offset
    # are mapped to 0 (underflow) or null (overflow) before the cast.
    exponent = F.regexp_extract(F.concat(text, F.lit("e0")), _EXPONENT, 1).try_cast(
        "double"
    )
    max_exponent = F.length(text) + _AMOUNT_DIGITS
    normalized = F.when(exponent < -max_exponent, "0").when(
        exponent <= max_exponent, trimmed(text)
    )
    castable = F.when(text.rlike(_PLAIN_AMOUNT), text).when(
        text.rlike(_POSITIVE_NUMBER), normalized
    )
    return castable.try_cast(AMOUNT_TYPE)
