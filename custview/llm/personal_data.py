"""Detect and redact personal data (PII) using only DataFrame functions, without a shuffle.

For each kind of PII, a regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and nearby context
words raise or lower the score. Kinds with a distinctive format score high enough to pass in any context. Kinds that
resemble ordinary numbers are reported only when a supporting context word is nearby.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.documents import text_or_empty
from custview.llm.matches import find_matches, redacted

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words indicating that the following number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "example",
    "sample",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        kind: Label assigned to matching spans.
        pattern: Java regex. Repeated groups should be possessive to avoid a stack overflow on long runs.
        is_valid: Match validator. Invalid matches are dropped without trying a shorter match.
        score: Base confidence of a valid match, before context adjustments.
        cues: Lowercase context words that raise the score when found near a match.
        needs: Substring that every match contains. The regex is skipped for documents without it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    cues: Sequence[str]
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        _to_digit_array(F.reverse(digits)),
        lambda n, index: F.when(index % 2 == 1, doubled[n]).otherwise(n),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid ISO 7064 check digits."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _to_digit_array(digits: Column) -> Column:
    return F.split(digits, "").cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, n: acc + n)


def _always_valid(_value: Column) -> Column:
    return F.lit(True)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    iban = F.replace(value, F.lit(" "), F.lit(""))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ipv6(value: Column) -> Column:
    num_groups = F.regexp_count(value, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ~value.rlike("[^:]:$") & (
        ((num_groups == 8) & (num_double_colons == 0))
        | (num_groups.between(3, 7) & (num_double_colons == 1))
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _is_routing_number(value: Column) -> Column:
    return (
        _array_sum(
            F.zip_with(
                _to_digit_array(value),
                F.lit([3, 7, 1] * 3),
                lambda digit, weight: digit * weight,
            )
        )
        % 10
        == 0
    )


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")

# The lookbehinds in the first two patterns are only an optimization: they skip retries within a run that already failed.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        score=0.9,
        cues=("email", "mail", "contact", "write", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4,
        score=0.7,
        cues=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.7,
        cues=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        score=0.7,
        cues=_PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        _is_iban,
        score=0.8,
        cues=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){3,7}(?![\w:])",
        _is_ipv6,
        score=0.6,
        cues=_IP_CONTEXT_WORDS,
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        score=0.5,
        cues=("ssn", "social security", "taxpayer"),
        needs="-",
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        score=0.3,
        cues=("routing", "aba", "rtn"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _always_valid,
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
    ),
)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (``kind``, ``start``, ``end``, ``score``) in a non-null text.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by recognizer
    order. Spans of different kinds may overlap.
    """
    spans = F.concat(
        *[
            _scored_spans(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        ]
    )
    return F.transform(
        F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "score")]
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text, with each span replaced by its kind.

    Null text is treated as empty and has no spans. Texts are scanned in full regardless of length. Duplicate rows and
    rows with a null id are processed like any other row, and other columns are ignored.
    """
    text = text_or_empty()
    with_spans = docs.select(
        "doc_id",
        text.alias("text"),
        personal_data_spans(text, recognizers, min_score).alias("spans"),
    )
    return with_spans.select(
        "doc_id", "spans", redacted(F.col("text"), F.col("spans")).alias("redacted")
    )


def _scored_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    def score_match(match: Column) -> Column:
        bonus = (
            _keyword_indicator(
                F.concat_ws(" ", match["before"], match["after"]), recognizer.cues
            )
            * CONTEXT_BONUS
        )
        penalty = (
            _keyword_indicator(match["before"], NEGATIVE_CONTEXT_WORDS)
            * NEGATIVE_CONTEXT_PENALTY
        )
        return F.struct(
            match["start"].alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.round(F.least(F.lit(1.0), recognizer.score + bonus - penalty), 6).alias(
                "score"
            ),
        )

    search_text = (
        F.when(text.contains(recognizer.needs), text).otherwise("")
        if recognizer.needs
        else text
    )
    candidates = find_matches(search_text, recognizer.pattern)
    return F.transform(
        F.filter(candidates, lambda match: recognizer.is_valid(match["value"])),
        score_match,
    )


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the keywords, otherwise 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in keywords)
    return (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})s?(?!\p{{L}})").cast("int")
        if keywords
        else F.lit(0)
    )
