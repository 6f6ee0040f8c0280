"""Small synthetic input tables with ties, duplicates, boundary values and malformed records."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from custview.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table

BLANKS = [None, "", " ", "\t\n", "\xa0", "\N{IDEOGRAPHIC SPACE}\x85"]
INVALID_IDS = [
    *BLANKS,
    "-3",
    "+3",
    "3.0",
    "C-3",
    "\N{FULLWIDTH DIGIT THREE}",
    "9223372036854775808",
    "1 2",
    " 4",
    "4\n",
]
TEXTS = [
    "a",
    "A",
    "a ",
    "b",
    "é",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    'say "hi", \\',
    "<x>&]]>",
    "l1\r\nl2\rl3\n",
    "\x1c",
]
AMOUNTS = [
    "5",
    "5.00",
    " 5.",
    ".5",
    "+7.125",
    "0.004",
    "1e2",
    "2E-2",
    "1e-400",
    "12.50",
    "30",
    "123456789012345.67",
]
INVALID_AMOUNTS = [
    *BLANKS,
    "0",
    "0.0e5",
    "-1",
    "NaN",
    "Infinity",
    "1_000",
    "1,5",
    "1d",
    "1e16",
    ".",
    "e5",
    "0x10",
    "1e",
]
DATES = [
    "2024-1-5",
    "2024-01-05",
    "2024-02-29",
    "2024-03-01",
    "2024-06-30",
    "2024-09-30",
    "2024-10-01",
    "2024-12-29",
]
BOUNDARY_DATES = ["2024-12-30", "1970-01-01", "0001-01-01", "9999-12-31"]
INVALID_DATES = [
    *BLANKS,
    "2023-02-29",
    "24-01-05",
    "2024-13-01",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-05T10:00",
    "20240105",
]
FEEDBACK_TEXTS = [
    "Good!",
    "good",
    "GOOD good bad",
    "bad, BAD",
    "ok",
    "good bad",
    "goodness",
    "sehr SCHÖN",
    "not2bad",
    "x\ny\rawful",
]
LEXICON = [
    ("good", 1),
    ("bad", -1),
    ("awful", -2),
    ("ok", 0),
    ("schön", 2),
    ("Great", 2),
    ("two words", 1),
    ("", 1),
]
REPLY_LINES = [
    "Positive",
    "2. **NEGATIVE**",
    "- neutral\r",
    "not negative",
    "negative or positive",
    "",
    "fine",
]
INVALID_BODIES = [
    None,
    "",
    "{",
    '{"text": "Positive"',
    '{"text": 5}',
    '{"text": null}',
    '{"text": " \\n"}',
    '{"text": "Positive"} x',
]
INVALID_BODIES += [
    '["Positive"]',
    '{"Text": "Positive"}',
    '{"text": ["Positive"]}',
    "{'text': 'Positive'}",
    "null",
]
INVALID_NOTIFICATIONS = [
    None,
    "",
    "{}",
    "[]",
    '{"Records": []}',
    '{"Records": null}',
    '{"Records": {"a": 1}}',
    '{"Records": "[1]"}',
]
INVALID_NOTIFICATIONS += [
    '{"Records": [{"s3": ',
    '{"records": [{}]}',
    '{"Records": [{}]} trailing',
    '[{"Records": [{}]}]',
]


def customer(id_text: str, name: str = "Ann", city: str = "Oslo") -> str:
    return f"<Customer><CustomerID>{id_text}</CustomerID><Name>{name}</Name><City>{city}</City></Customer>"


XML_FILES = [
    f"<Customers>{customer('1')}{customer(' 02 ', ' B&amp;o ')}{customer('x')}{customer('1')}</Customers>",
    f'\N{BYTE ORDER MARK}<?xml version="1.0" encoding="ISO-8859-1"?>'
    f'<All><R>{customer("3", "<![CDATA[<é>]]>")}</R></All>',
    "<Customers><Customer k='1'><City>B&#13;</City><name>low</name><Name l='n'>Z<b>old</b>ed</Name><Name>Second</Name>"
    f"<CustomerID>4</CustomerID><Address><City>Inner</City></Address>{customer('5')}</Customer><Customer/></Customers>",
    f"<Customers>{customer('6', ' ', '')}<!-- {customer('7')} --><customer/></Customers>",
    "<!DOCTYPE c [<!ENTITY who 'Eve'>]>"
    f"<Customers xmlns:p='urn:p'>{customer('8', '&who;</Name><p:Tag/><Name>')}</Customers>",
    "<Customers>"
    + customer(
        "1",
        "A",
        "B</City><Email> </Email><Phone>2</Phone><LoyaltyTier>gold<b/></LoyaltyTier><City>",
    )
    + customer(
        "1", "A", "B</City><Phone>1</Phone><Phone>0</Phone><Segment> s</Segment><City>"
    )
    + "</Customers>",
    customer("9"),
    "<Customers/>",
    f"<Customers>{customer('1')}<Customer>",
    f"<Customers>{customer('1')}</Customers><more/>",
    "",
]
JSON_FILES = [
    '[{"CustomerID": 1, "Amount": 1.005e0, "Product": "a\\r\\n\\"é", "Date": "2024-1-5", "Coupon": {"on": false}},\n'
    ' {"CustomerID": "2", "Amount": " 7 ", "Product": " b ", "Date": "2024-01-05", "_upload_id": 0} ,'
    ' null, 5, [1], {}, "],"]',
    '\N{BYTE ORDER MARK} {"CustomerID": 0, "CustomerID": 3, "Amount": 123456789012345.675,'
    ' "Product": "c", "Date": "2024-02-29"}\n',
    '[{"CustomerID": 7.0, "Amount": true, "Product": 5, "Date": 20240105},'
    ' {"customerid": 1, "Amount": [1], "Product": null}]',
    '[{"CustomerID": 4, "Amount": 9, "Product": "d", "Date": "2024-03-01"},'
    ' {"CustomerID": 4, "Amount": 8, "Product": "d", "Date": "2024-03-01"},'
    ' {"CustomerID": 1e0, "Amount": -0.0, "Product": "", "Date": ""}]',
    '[{"CustomerID": 1, "Amount": 2, "Product": "e", "Date": "2024-03-01", "Channel": 5, "Coupon": {"code": "A"}},'
    ' {"CustomerID": 1, "Amount": 2, "Product": "e", "Date": "2024-03-01", "Channel": "", "Coupon": {"code": "B"}},'
    ' {"CustomerID": 1, "Amount": 2, "Product": "f", "Date": "2024-03-01", "Coupon": "C", "Coupon/code": "D"}]',
    "[]",
    '[{"CustomerID": 1}',
    "[{}] []",
    '[{"Amount": NaN}]',
    "[{},]",
    "5",
    "",
]
CSV_FILES = [
    'CustomerID,Rating,Feedback\n1,5,good\n\n2,+3,"a ""b"", c\r\nd"\n3,1\n4,2,bad\\,surplus\n1,4,good\n',
    '\N{BYTE ORDER MARK}"Date",Rating,Feedback,CustomerID,Rating\r\n'
    'd,9, ok ,4,2\r\nd,1,x,3\r\n\r\nd,,5" nail\rbad,3, 4\r\n',
    'CustomerID,Rating,Feedback\n2,5,"never closed\n3,1,awful',
    "CustomerID,Stars,Feedback\n1,5,good\n,,\n \n",
    "Survey,CustomerID,Rating,Feedback,Date\nb,1,1,so,2024-1-1\na,1,1,so\n,1,2,other, \n",
    "CustomerID,Rating,Feedback",
    "",
]
FILES = {
    ".xml": XML_FILES,
    ".json": JSON_FILES,
    ".csv": CSV_FILES,
    ".CSV": CSV_FILES[:1],
    ".txt": ["note"],
}
FOLDERS = [
    "raw/customer_details/",
    "raw/purchases/withdraw/",
    "raw/feedback/a b+é/",
    "other/raw/",
]


class _RecordGenerator(Random):
    def mostly(
        self,
        common_values: Sequence,
        rare_values: Sequence,
        rare_probability: float = 0.1,
    ) -> object:
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def time(self) -> datetime:
        """Return one of a small set of timestamps at or near month, week, hour and window boundaries."""
        day = self.choice(
            [datetime(2024, month, 1, tzinfo=UTC) for month in (7, 10, 12)]
        )
        minutes = self.choice([0, 5, 10, 15, 60, 120, 168 * 60, -168 * 60])
        return day + timedelta(minutes=minutes, microseconds=self.choice([-1, 0, 0, 1]))

    def customer_id(self) -> str | None:
        valid_ids = (
            ["1"] * 20 + [str(i) for i in range(40)] + ["007", "9223372036854775807"]
        )
        return self.mostly(valid_ids, INVALID_IDS)

    def origin(self) -> tuple[str, datetime]:
        return f"{self.choice(FOLDERS)}{self.randrange(30)}", self.time()

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def customer(self) -> tuple:
        local_part = self.randrange(150)
        email = self.mostly(
            [
                f"{local_part}@shop.example",
                f"\xa0{local_part}@SHOP.example ",
                str(local_part),
            ],
            BLANKS,
            0.6,
        )
        phone = self.mostly(
            [f"+{self.randrange(150)}", f"({self.randrange(150)})"],
            [None, "n/a", ""],
            0.7,
        )
        name = self.mostly(TEXTS, BLANKS, 0.2)
        city = self.mostly(TEXTS[:4], BLANKS)
        return (
            self.customer_id(),
            name,
            city,
            email,
            phone,
            self.mostly(["", "a", "b"], [None]),
            *self.origin(),
        )

    def purchase(self) -> tuple:
        purchase_date = self.mostly(DATES * 8 + BOUNDARY_DATES, INVALID_DATES)
        product = self.mostly([*TEXTS, "c", "d"], BLANKS)
        customer_id = self.customer_id()
        amount = self.mostly(AMOUNTS, INVALID_AMOUNTS)
        return (
            customer_id,
            amount,
            product,
            purchase_date,
            self.choice([None, "", "web"]),
            *self.origin(),
        )

    def feedback(self) -> tuple:
        rating = self.mostly(
            ["1", "2", " 3\xa0", "+4", "05"],
            [*BLANKS, "0", "6", "4.0", "-1", "15", "+ 1"],
        )
        text = self.mostly(FEEDBACK_TEXTS + TEXTS[-4:], BLANKS)
        return (
            self.customer_id(),
            rating,
            text,
            self.mostly(DATES, [None, *INVALID_DATES], 0.3),
            *self.origin(),
        )

    def uploads(self) -> list[tuple]:
        contents = [
            (extension, text.encode())
            for extension, texts in FILES.items()
            for text in texts
        ]
        contents += [
            (extension, content)
            for extension in FILES
            for content in (b"caf\xe9", "[]".encode("utf-16"))
        ]
        files = [
            (f"{self.choice(FOLDERS)}{i}{extension}", content)
            for i, (extension, content) in enumerate(contents)
        ]
        files += [
            (f"{self.choice(FOLDERS)}again{extension}", content)
            for extension, content in contents * 2
        ]
        upload_ids = self.sample(range(-5, 1000), len(files))
        return [
            (upload_id, key, self.time(), content)
            for upload_id, (key, content) in zip(upload_ids, files)
        ]

    def notice(self, event_id: int, object_keys: Sequence[str]) -> tuple:
        def generate_s3_record() -> object:
            key = self.mostly(
                [quote_plus(self.choice(object_keys), "/")],
                ["gone.csv", "%", "%+1", "%C3", "%EF%BF%BD", "", 5, None],
            )
            return self.mostly(
                [{"s3": {"object": {"key": key}}}],
                [None, 5, {}, {"s3": []}, {"s3": {"object": {"Key": "k"}}}],
            )

        payload = json.dumps(
            {"Records": [generate_s3_record() for _ in range(self.randint(1, 3))]}
        )
        return event_id, self.time(), self.mostly([payload], INVALID_NOTIFICATIONS, 0.2)

    def run_write(self, write_id: int) -> tuple:
        def choose_nullable(*values: object) -> object:
            return self.mostly(values, [None], 0.35)

        return (
            *(
                write_id,
                f"run-{self.randrange(150)}",
                self.mostly(["main"], ["side", "Main"], 0.3),
            ),
            self.mostly(["RUNNING", "SUCCESS", "FAILED"], ["failed", "STOPPED"]),
            *(
                choose_nullable(self.time()),
                choose_nullable(self.time()),
                choose_nullable(0, 7, -1),
            ),
            *(
                choose_nullable(90.0, 89.5, 100.0, 12.25, math.nan, -math.inf),
                choose_nullable(0, 3),
                choose_nullable([], ["a", None]),
            ),
            *(
                choose_nullable("publish", "publish", "read", "Publish"),
                choose_nullable("", "boom"),
                self.time(),
            ),
        )

    def metric_point(self) -> tuple:
        measured_at = self.time()
        name = self.choice(["Errors", "LambdaValidationFailures", "errors", "Duration"])
        value = self.mostly(
            [1.0, 2.0, 2.5, 5.0], [0.0, -1.0, math.nan, math.inf, -math.inf]
        )
        delay = timedelta(minutes=self.choice([0, 0, 15, 15, 600, -1]))
        return (
            measured_at,
            self.choice(["main", "side"]),
            name,
            value,
            self.choice(["Count", None]),
            measured_at + delay,
        )

    def call(self, call_id: int) -> tuple:
        entries = [
            (self.customer_id(), self.mostly(FEEDBACK_TEXTS, [None]))
            for _ in range(self.randint(1, 6))
        ]
        lines = self.choices(
            REPLY_LINES, k=len(entries) + self.mostly([0], [-1, 1], 0.2)
        )
        response_body = json.dumps(
            {
                "text": self.choice(["", "\xa0\n"])
                + "\n".join(lines)
                + self.choice(["", "\n"])
            }
        )
        request_entries = self.mostly(
            [[self.mostly([entry], [None], 0.05) for entry in entries]], [None, []]
        )
        return (
            call_id,
            self.time(),
            request_entries,
            self.mostly([response_body], INVALID_BODIES, 0.3),
        )

    def hand_label(self, label_id: int) -> tuple:
        label = self.mostly(["Positive", "Negative"], [None, "positive", "Mixed"])
        return label_id, self.mostly(FEEDBACK_TEXTS, BLANKS), label, self.time()


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _RecordGenerator(seed)
    uploads = generator.uploads()
    object_keys = [key for _, key, _, _ in uploads]
    return {
        "customer_records": generator.with_copies(
            [generator.customer() for _ in range(150)]
        ),
        "purchase_records": generator.with_copies(
            [generator.purchase() for _ in range(400)]
        ),
        "feedback_records": generator.with_copies(
            [generator.feedback() for _ in range(250)]
        ),
        "landing_files": uploads,
        "arrival_events": generator.with_copies(
            [generator.notice(event_id, object_keys) for event_id in range(200)]
        ),
        "run_events": generator.with_copies(
            [generator.run_write(write_id) for write_id in range(300)]
        ),
        "metric_points": generator.with_copies(
            [generator.metric_point() for _ in range(600)]
        ),
        "scorer_calls": generator.with_copies(
            [generator.call(call_id) for call_id in range(150)]
        ),
        "sentiment_labels": [generator.hand_label(label_id) for label_id in range(100)],
        "sentiment_lexicon": LEXICON,
        "alarm_rules": [
            ("errors", "Errors", "Sum", 300, 5.0),
            ("errors_weekly", "Errors", "Sum", 604_800, 0.0),
            ("slow", "Duration", "Average", 420, 2.0),
            ("slowest", "Duration", "Maximum", 1, -math.inf),
            ("silent", "Throttles", "Sum", 60, 0.0),
            ("other_statistic", "Errors", "sum", 60, 0.0),
            ("no_period", "Errors", "Sum", 0, 0.0),
            ("no_threshold", "Errors", "Sum", 60, math.nan),
        ],
    }


def write(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
