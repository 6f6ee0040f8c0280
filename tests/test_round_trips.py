"""Round-trip tests for zone exports, using synthetic adversarial strings and files."""

from __future__ import annotations

import json
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pytest
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES
from custview.functions.text import has_text, replace_invalid_xml_chars
from custview.jobs.backfill import ZoneExport
from custview.operators.curation import Feeds
from tests.support import assert_rows_equal, timestamp_at, create_df

XML_TEXT_FRAGMENTS = [
    "a",
    "é",
    "\N{GRINNING FACE}",
    " ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\x85",
    "\N{LINE SEPARATOR}",
    ",",
]
XML_TEXT_FRAGMENTS += [
    '"',
    '""',
    "'",
    "\\",
    "#",
    "null",
    "<",
    "/>",
    "&",
    "]]>",
    "<!--",
    "</Customer>",
    "<Customer>",
    "{",
    "}",
]
XML_TEXT_FRAGMENTS += ["\N{BYTE ORDER MARK}"]
TEXT_FRAGMENTS = [*XML_TEXT_FRAGMENTS, "\x00", "\x1a", chr(0xFFFF)]
XML_FIELD_NAMES = [
    "Name",
    "name",
    "CITY",
    "Customer",
    "Customers",
    "CustomerNote",
    "_VALUE",
    "_upload_id",
    "p:Name",
    "é",
]
NON_XML_FIELD_NAMES = ["", "amount", "RATING", "_upload_id", "_corrupt_record", "Note"]


class FileGenerator(Random):
    def text(self, fragments=TEXT_FRAGMENTS):
        return "".join(self.choices(fragments, k=self.randint(0, 4)))

    def usually(self, value, fragments=TEXT_FRAGMENTS):
        return value if self.random() < 0.85 else self.text(fragments)

    def mixed(self, required, make_extra):
        parts = [part for part in required if self.random() < 0.97] + [
            make_extra() for _ in range(self.randint(0, 2))
        ]
        return self.sample(parts, len(parts))

    def element(self, name, text, depth=0):
        attribute_names = self.sample(
            ["k", "_upload_id", "Name", "p:nil", "xml:lang"],
            self.choice([0, 0, 0, 1, 2]),
        )
        attributes = "".join(
            f" {key}={quoteattr(self.text(XML_TEXT_FRAGMENTS))}"
            for key in attribute_names
        )
        child = (
            self.extra_element(depth + 1) if depth < 2 and self.random() < 0.15 else ""
        )
        return f"<{name}{attributes}>{text}{child}</{name}>{self.choice(['', '', ' ', 'tail', '<!-- -->', '<?p?>'])}"

    def extra_element(self, depth=0):
        return self.element(
            self.choice(XML_FIELD_NAMES),
            self.escaped(self.text(XML_TEXT_FRAGMENTS)),
            depth,
        )

    def escaped(self, text):
        return escape(text, {"\r": "&#13;"})

    def xml_file(self):
        def generate_customer():
            fields = {
                "CustomerID": self.usually(" 7", XML_TEXT_FRAGMENTS),
                "Name": self.text(XML_TEXT_FRAGMENTS),
                "City": "Oslo\n",
            }
            children = [
                self.element(name, self.escaped(text)) for name, text in fields.items()
            ]
            return self.element(
                "Customer", "".join(self.mixed(children, self.extra_element))
            )

        return f"<Customers xmlns:p='urn:p'>{''.join(generate_customer() for _ in range(5))}</Customers>"

    def json_file(self):
        def generate_value():
            return self.choice(
                [
                    json.dumps(self.text()),
                    "null",
                    "1e400",
                    "[[], {}]",
                    '{"Amount": 1}',
                    "9" * 60,
                ]
            )

        def generate_purchase():
            members = [
                '"CustomerID": '
                + self.choice(["7", '"07"', "9223372036854775807", generate_value()]),
                '"Amount":\r\n'
                + self.choice(
                    ["1.005", "2E-2", "123456789012345.675", '" 5."', generate_value()]
                ),
                f'"Product": {json.dumps(self.text(), ensure_ascii=self.random() < 0.5)}',
                f'"Date": {json.dumps(self.usually("2024-1-5"))}',
            ]
            return (
                "{"
                + ",\n".join(
                    self.mixed(
                        members,
                        lambda: f'"{self.choice(NON_XML_FIELD_NAMES)}": {generate_value()}',
                    )
                )
                + " }"
            )

        return (
            "["
            + ",".join(
                generate_purchase() if self.random() < 0.9 else generate_value()
                for _ in range(5)
            )
            + "]"
        )

    def csv_file(self):
        def format_line(values):
            quoted = [
                '"' + value.replace('"', '""') + '"' if self.random() < 0.9 else value
                for value in values
            ]
            return ",".join(quoted) + self.choice(["\n", "\r\n"])

        def generate_row():
            values = [
                self.usually("4") if name in ("CustomerID", "Rating") else self.text()
                for name in header
            ]
            return self.choice(
                [values, values, values, values[:-1], [*values, self.text()]]
            )

        header = self.mixed(
            FEEDBACK.required, lambda: self.choice([*NON_XML_FIELD_NAMES, '"\r\n,'])
        )
        return format_line(header) + "".join(
            format_line(generate_row()) for _ in range(5)
        )


@pytest.mark.parametrize(
    ("feed", "usual"),
    [
        (CUSTOMERS, "7 Ann Oslo a@x 1 retail"),
        (PURCHASES, "7 5 mug 2024-1-5 web"),
        (FEEDBACK, "7 4 good today"),
    ],
    ids=["customers", "purchases", "feedback"],
)
def test_export_round_trip_preserves_field_values(spark, tmp_path, feed, usual):
    generator = FileGenerator(12)
    field_values = [
        [
            generator.choice([value, value, generator.text(), None])
            for value in usual.split()
        ]
        for _ in range(5000)
    ]
    rows = [(*values, generator.text(), timestamp_at()) for values in field_values]
    records_df = create_df(spark, feed.table, rows)
    export = ZoneExport(spark, str(tmp_path))
    export.write(Feeds({feed: records_df}))

    text_columns = [
        replace_invalid_xml_chars(F.col(name)) if feed is CUSTOMERS else F.col(name)
        for name in feed.columns
    ]
    normalized_columns = [F.when(has_text(column), column) for column in text_columns]
    assert_rows_equal(
        export.read("validated", feed)
        .union(export.read("error", feed))
        .select(normalized_columns),
        records_df.select(normalized_columns),
    )
