"""Tests for column expressions on synthetic edge-case values."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from custview.functions import object_keys, parsing, payloads, text, times
from custview.session import session_settings
from tests import by_hand, odd_tables
from tests.support import create_df, collect_tuples


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", function(F.col("value"))))
        )
    ]


def assert_function_outputs(spark, function, expected):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "by_rule", "pieces"),
    [
        (
            parsing.parse_id,
            by_hand.as_id,
            [
                "0",
                "7",
                "922337203685477580",
                "8",
                " ",
                "+",
                "\n",
                "\N{SUPERSCRIPT TWO}",
            ],
        ),
        (
            parsing.parse_padded_id,
            lambda value: by_hand.as_id(by_hand.trim(value)),
            ["0", "7", " ", "\xa0", "\x1c", "-"],
        ),
        (
            parsing.parse_rating,
            by_hand.as_rating,
            ["0", "1", "5", "6", "+", ".", " ", "\x85"],
        ),
        (
            parsing.parse_amount,
            by_hand.as_amount,
            ["0", "5", "49", "99999999.", ".", ".00", "e1", "e-2", "+", "-", "\t"],
        ),
        (
            parsing.parse_date,
            by_hand.as_date,
            ["2024-", "1900-", "1582-", "2-", "02-", "10-", "29", "10", "0", "1", " "],
        ),
    ],
)
def test_parsers_match_reference_on_random_input(spark, ansi, parse, by_rule, pieces):
    rng = Random(3)
    values = ["".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(3000)]
    values += odd_tables.INVALID_IDS + odd_tables.AMOUNTS + odd_tables.INVALID_AMOUNTS
    values += odd_tables.BOUNDARY_DATES + odd_tables.INVALID_DATES
    expected = {value: by_rule(value) for value in values}

    assert len(set(expected.values())) > 2
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(spark, parse, expected)


def test_parse_amount_boundary_values(spark):
    expected = {
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0.005": Decimal("0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0." + "0" * 60 + "1e62": Decimal("10.00"),
        "1" + "0" * 60 + "e-60": Decimal("1.00"),
        "1e-99999999": Decimal("0.00"),
        "1e-" + "9" * 400: Decimal("0.00"),
        "1e2147483647": None,
        "0e-99999999": None,
    }
    assert_function_outputs(spark, parsing.parse_amount, expected)


def test_whitespace_matches_unicode_property(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + [
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]
    assert_function_outputs(
        spark,
        text.has_text,
        {char: not regex.match(r"\p{White_Space}", char) for char in characters},
    )
    assert_function_outputs(spark, text.has_text, {None: False, "": False})
    assert_function_outputs(
        spark,
        text.trimmed,
        {
            None: None,
            " \xa0": "",
            "\ta": "a",
            " a \n b\x85\n": "a \n b",
            " " * 99_999 + "x": "x",
        },
    )


def test_tokenization_splits_on_non_letters(spark):
    assert_function_outputs(
        spark,
        text.words,
        {"So-so, SCHÖN_x2y": ["so", "so", "schön", "x", "y"], "5!": []},
    )


def test_form_decoding_is_strict(spark):
    expected = {
        "a+b%2B%C3%a9": "a b+é",
        "é": "é",
        "%EF%BF%BD": text.REPLACEMENT_CHAR,
        "%2541": "%41",
        "": "",
    }
    assert_function_outputs(
        spark,
        payloads.form_decoded,
        expected | dict.fromkeys([None, "%", "%4", "%zz", "%-0", "%C3", "%FF"]),
    )


def test_json_extraction_requires_single_well_formed_object(spark):
    valid_cases = {
        ' {"text": "a"}\n': "a",
        '{"text": "a", "text": "b"}': "b",
        '{"x": {"k": 1, "k": 2}, "text": ""}': "",
    }
    invalid_payloads = [
        '{"text": "a"}}',
        '{"text": "a"}, "seal": 0} ',
        '{"text": "a"}, "x": 1',
        '{"text": "a", "n": NaN}',
        '{"text": 1}',
    ]
    assert_function_outputs(
        spark,
        lambda body: payloads.json_string(payloads.json_member(body, "text")),
        valid_cases
        | dict.fromkeys(
            [
                *invalid_payloads,
                None,
                "",
                "null",
                '"a"',
                '{"text": "a"',
                '{"text": "a"}{}',
            ]
        ),
    )


def test_zone_key_replaces_only_zone_prefix(spark):
    expected = {
        "raw/withdraw/raw/a.csv": "error/withdraw/raw/a.csv",
        "x/raw/a.csv": "error/x/raw/a.csv",
    }
    assert_function_outputs(
        spark, lambda key: object_keys.zone_key(key, "error"), expected
    )


def test_utc_date_ignores_session_time_zone(spark, unusual_session):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 4, 6, 16, 30, tzinfo=UTC),
    ]
    assert evaluate_column_function(spark, times.utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2024, 4, 6),
    ]
