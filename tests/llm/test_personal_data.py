"""Tests for PII detection. All addresses and numbers are synthetic or well-known test values."""

from __future__ import annotations

import hashlib
import random
import re

from custview.llm.personal_data import find_personal_data
from custview.llm.queries import BASE_PII_KINDS, personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    load_document_texts,
    with_duplicate_and_null_ids,
)
from tests.support import collect_dicts


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_base_spans(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] in BASE_PII_KINDS
    ]


def test_sample_corpus_matches_reference_rules(spark, medium_dir):
    results = collect_by_id(personal_data_report(spark, medium_dir))
    for doc_id, text in load_document_texts(medium_dir).items():
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert results.pop(doc_id) == {
            "doc_id": doc_id,
            **{
                f"n_{kind}": sum(span[0] == kind for span in spans)
                for kind in BASE_PII_KINDS
            },
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }
    assert not results


def test_random_fragment_sequences_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+_ ()\né😀a1",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
        "+49 30 123456",
    ]
    texts = [
        "".join(rng.choices([*fragments, "order ", "version "], k=25))
        for _ in range(1_500)
    ]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f"]
    results = collect_by_id(
        find_personal_data(with_conflicting_columns(documents(spark, texts)))
    )
    assert [get_base_spans(results[doc_id]) for doc_id in range(len(texts))] == [
        find_reference_spans(text or "") for text in texts
    ]


def test_extended_pii_kinds_are_validated_by_checksum_and_context(spark):
    redactions = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay GB82WEST12345698765432.": "pay [IBAN].",
        "pay GB83WEST12345698765431.": "pay GB83WEST12345698765431.",
        "Routing number 011000015": "Routing number [ROUTING_NUMBER]",
        "Routing number 011000016": "Routing number 011000016",
        "we sold 011000015": "we sold 011000015",
        "call (202) 555-0143": "call [LOCAL_PHONE]",
        "part (202) 555-0143": "part (202) 555-0143",
        "mine is 078-05-1120": "mine is [SSN]",
        "serial 078-05-1120": "serial 078-05-1120",
        "ssn 666-05-1120": "ssn 666-05-1120",
        "from 2001:db8::8a2e:7334 at 12:30:45:10": "from [IPV6] at 12:30:45:10",
        "😀 1.2.3.4@example.org, 4111111111111111": "😀 [EMAIL], [CARD]",
    }
    results = collect_by_id(find_personal_data(documents(spark, redactions)))
    assert [results[doc_id]["redacted"] for doc_id in range(len(redactions))] == list(
        redactions.values()
    )


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    results = collect_by_id(
        find_personal_data(
            documents(spark, ["version 1.2.3.4", "at 1.2.3.4", "client IP 1.2.3.4"])
        )
    )
    assert [results[doc_id]["spans"][0]["score"] for doc_id in range(3)] == [
        0.5,
        0.7,
        1.0,
    ]


def test_scans_long_sequences_and_many_spans_without_truncation(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c" * 20_000,
    ]
    results = collect_by_id(find_personal_data(documents(spark, texts)))
    assert [len(results[doc_id]["spans"]) for doc_id in range(5)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert results[4]["redacted"] == "é [EMAIL]" * 20_000


def test_returns_one_row_per_input_row_regardless_of_id(spark):
    rows = collect_dicts(
        find_personal_data(with_duplicate_and_null_ids(documents(spark, ["a@b.c"])))
    )
    assert [(row["doc_id"], row["redacted"]) for row in rows] == [
        (0, "[EMAIL]"),
        (0, "[EMAIL]"),
        (None, "[EMAIL]"),
    ]
    assert find_personal_data(documents(spark, [])).isEmpty()
