"""Tests for parsing files into records. The malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custview.sources.cutting import Origin, parse_file
from custview.sources.uploads import parse_records
from tests import by_hand
from tests.support import timestamp_at, create_df, collect_tuples

ORIGIN = Origin(7, "raw/a")

property_test_settings = settings(max_examples=300, database=None, deadline=None)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


@property_test_settings
@given(st.text('a,"\\\r\n \x00', max_size=30))
def test_csv_parsing_matches_reference_parser(body):
    text = f"CustomerID,Rating,Feedback\n{body}"
    expected = [
        [value or None for value in [*row, "", ""][:3]]
        for row in by_hand.parse_csv_rows(text)[1:]
    ]

    status, records = parse_file("feedback", text.encode(), ORIGIN)

    assert status == "processed"
    assert [list(record.fields.values()) for record in records] == expected
    assert [by_hand.parse_csv_rows(record.zone_text)[0][:4] for record in records] == [
        [*(value or "" for value in row), "7"] for row in expected
    ]


@property_test_settings
@given(st.lists(json_values, max_size=4), st.sampled_from([None, 2]))
def test_zone_text_preserves_json_elements_as_single_lines(elements, indent):
    _, records = parse_file(
        "purchases", json.dumps(elements, indent=indent).encode(), ORIGIN
    )

    expected_objects = [
        element if element and isinstance(element, dict) else {"_value": element}
        for element in elements
    ]
    lineage_fields = {"_upload_id": 7, "_source_key": "raw/a"}
    assert [json.loads(record.zone_text) for record in records] == [
        obj | lineage_fields for obj in expected_objects
    ]
    assert not any("\n" in record.zone_text for record in records)


@property_test_settings
@given(
    st.sampled_from(["customers", "purchases", "feedback", None]),
    st.binary(max_size=20),
)
def test_parse_file_does_not_raise_on_arbitrary_bytes(feed, content):
    status, records = parse_file(feed, content, ORIGIN)
    assert status == "processed" or not records


def test_unpaired_surrogate_is_replaced():
    _, [record] = parse_file(
        "purchases", json.dumps({"Product": "a" + chr(0xD800)}).encode()
    )
    assert record.fields == {"Product": "a\N{REPLACEMENT CHARACTER}"}


def test_malicious_files_are_unparseable():
    entities = "".join(
        f"<!ENTITY e{level + 1} '{f'&e{level};' * 10}'>" for level in range(10)
    )
    xml_bomb = f"<!DOCTYPE c [<!ENTITY e0 'x'>{entities}]><c>&e10;</c>"
    xxe_payload = "<!DOCTYPE c [<!ENTITY e SYSTEM 'file:///made/up'>]><c>&e;</c>"

    assert parse_file("customers", xml_bomb.encode()) == ("unparseable", [])
    assert parse_file("customers", xxe_payload.encode()) == ("unparseable", [])
    assert parse_file("purchases", b"[" * 1_000_000) == ("unparseable", [])


@pytest.mark.parametrize("origin", [None, ORIGIN])
@pytest.mark.parametrize("depth", [1_100, 60_000])
def test_parse_status_depends_on_syntax_not_nesting_depth(origin, depth):
    xml = f"<c><Customer><Name>A</Name>{'<x>' * depth}{'</x>' * depth}</Customer></c>"
    json_template = (
        '[{"Product": "a", "x": '
        + '[{"]": ' * depth
        + "INNERMOST"
        + "}]" * depth
        + '}, {"Product": "b"}]'
    )

    assert [
        record.fields["Name"]
        for record in parse_file("customers", xml.encode(), origin)[1]
    ] == ["A"]
    _, records = parse_file(
        "purchases", json_template.replace("INNERMOST", "1").encode(), origin
    )
    assert [record.fields["Product"] for record in records] == ["a", "b"]
    assert parse_file("purchases", json_template.encode(), origin) == (
        "unparseable",
        [],
    )


def test_large_files_and_long_fields_are_not_truncated(spark):
    many_rows_csv = "Feedback\n" + "x\n" * 25_000
    long_field_csv = "Feedback\n" + "y" * 500_000
    uploads_df = create_df(
        spark,
        "landing_files",
        [
            (1, "a.csv", timestamp_at(), many_rows_csv.encode()),
            (2, "b.csv", timestamp_at(), long_field_csv.encode()),
        ],
    )

    records = collect_tuples(
        parse_records(uploads_df.coalesce(1)).select(
            "upload_id", "record_no", "feedback"
        )
    )

    assert sorted(records) == [
        (1, record_no, "x") for record_no in range(1, 25_001)
    ] + [(2, 1, "y" * 500_000)]
