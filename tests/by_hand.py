"""Pure-Python reference implementation of the parsing and validation rules, used to verify the Spark jobs.

It deliberately uses different techniques from the library: a DOM tree, a character loop and decimal arithmetic.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_to_bytes
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import regex

from custview.sources.tables import table_path

FEED_BY_EXTENSION = {"xml": "customers", "json": "purchases", "csv": "feedback"}


def trim(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def as_id(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.isdecimal() and int(text) < 2**63
        else None
    )


def as_rating(text: str | None) -> int | None:
    rating = as_id(trim(text).removeprefix("+"))
    return rating if rating in range(1, 6) else None


def as_amount(text: str | None) -> Decimal | None:
    if not regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    ):
        return None
    amount = Decimal(trim(text))
    return (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if 0 < amount < Decimal("9999999999999999.995")
        else None
    )


def as_date(text: str | None) -> date | None:
    try:
        return date(
            *map(
                int,
                regex.fullmatch(
                    "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or ""
                ).groups(),
            )
        )
    except (AttributeError, ValueError):
        return None


@dataclass
class Upload:
    upload_id: int
    object_key: str
    arrived_at: datetime
    file_bytes: bytes
    status: str = "processed"
    records: list[dict] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.feed = FEED_BY_EXTENSION.get(self.object_key.rpartition(".")[2])
        try:
            text = self.file_bytes.decode().removeprefix("\N{BYTE ORDER MARK}")
            if self.feed is None:
                self.status = "ignored"
            else:
                parsers = {
                    "customers": _parse_customers,
                    "purchases": _parse_purchases,
                    "feedback": _parse_feedback,
                }
                self.records = parsers[self.feed](text)
        except UnicodeDecodeError:
            self.status = "unreadable"
        except (ExpatError, ValueError):
            self.status = "unparseable"

    @property
    def is_broken(self) -> bool:
        return self.status in ("unreadable", "unparseable")

    @property
    def counts(self) -> tuple[int, int]:
        return len(self.side("validated")), len(self.side("error"))

    def side(self, zone: str) -> list[dict]:
        return [record for record in self.records if record["zone"] == zone]


def uploads(data_dir: str) -> list[Upload]:
    """Return all uploads in processing order: by arrival time, then upload ID."""
    rows = pq.read_table(table_path(data_dir, "landing_files")).to_pylist()
    return sorted(
        (Upload(**row) for row in rows),
        key=lambda upload: (upload.arrived_at, upload.upload_id),
    )


def expected_zone_contents(
    data_dir: str, upload_ids: Collection[int] | None = None
) -> dict[tuple[str, str], Upload]:
    """Map each (object key, zone) to the latest upload that wrote to it, optionally limited to ``upload_ids``."""
    loaded = [
        upload
        for upload in uploads(data_dir)
        if upload_ids is None or upload.upload_id in upload_ids
    ]
    zone_writes = [
        (upload, zone)
        for upload in loaded
        for zone in ("validated", "error")
        if upload.side(zone)
    ]
    return {(upload.object_key, zone): upload for upload, zone in zone_writes}


def notices(data_dir: str) -> list[tuple]:
    """Return (event ID, entry number, received time, object key) for each arrival notification entry."""
    rows = []
    events = pq.read_table(table_path(data_dir, "arrival_events")).to_pylist()
    for event_id, received_at, payload in {tuple(event.values()) for event in events}:
        try:
            entries = json.loads(payload)["Records"]
        except (TypeError, ValueError, KeyError):
            entries = None
        numbered = (
            list(enumerate(entries, start=1)) if isinstance(entries, list) else []
        )
        rows += [
            (event_id, entry_no, received_at, _decode_object_key(entry))
            for entry_no, entry in numbered or [(0, None)]
        ]
    return rows


def expected_sentiment(text: str, lexicon: dict[str, int]) -> str:
    weights = [
        lexicon[word]
        for word in regex.findall(r"\p{L}+", text.lower())
        if word in lexicon
    ]
    if not weights:
        return "Unknown"
    return (
        "Positive"
        if sum(weights) > 0
        else "Negative" if sum(weights) < 0 else "Neutral"
    )


def parse_csv_rows(text: str) -> list[list[str]]:
    rows = []
    row = []
    value = ""
    state = "row"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                value, pos = value + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                value += char
        elif char == "\n" or pair == "\r\n":
            rows += [[*row, value]] if state != "row" else []
            row = []
            value = ""
            state = "row"
            pos = pos + (char == "\r")
        elif char == ",":
            row, value, state = [*row, value], "", "field"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            value, state = value + char, "plain"
    return rows + ([[*row, value]] if state != "row" else [])


def _decode_object_key(entry: object) -> str | None:
    try:
        encoded = entry["s3"]["object"]["key"]
        if regex.search("%(?![0-9a-fA-F]{2})", encoded):
            return None
        return unquote_to_bytes(encoded.replace("+", " ")).decode()
    except (TypeError, KeyError, UnicodeDecodeError):
        return None


def _build_validation_result(
    field_names: list[str], values: dict, **checks: str
) -> dict:
    reasons = [
        reason
        for reason, column in checks.items()
        if values[column] is None or not trim(str(values[column]))
    ]
    return {
        **values,
        "fields": set(field_names),
        "zone": "error" if reasons else "validated",
        "reasons": ",".join(reasons),
    }


def _parse_customers(text: str) -> list[dict]:
    def get_leading_text(children: list, tag: str) -> str | None:
        content = ""
        for node in next(
            (child.childNodes for child in children if child.tagName == tag), []
        ):
            if node.nodeType == node.ELEMENT_NODE:
                break
            content += (
                node.data
                if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
                else ""
            )
        return content if trim(content) else None

    records = []
    for element in minidom.parseString(text).documentElement.getElementsByTagName(
        "Customer"
    ):
        children = [
            node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
        ]
        raw_id, name, city = (
            get_leading_text(children, tag) for tag in ("CustomerID", "Name", "City")
        )
        values = {
            "raw_id": raw_id,
            "customer_id": as_id(trim(raw_id)),
            "customer_name": name,
            "city": city,
        }
        values["extras"] = tuple(
            get_leading_text(children, tag)
            for tag in ("Email", "Phone", "Segment", "LoyaltyTier")
        )
        field_names = [
            (
                f"{{{child.namespaceURI}}}{child.localName}"
                if child.namespaceURI
                else child.tagName
            )
            for child in children
        ]
        records.append(
            _build_validation_result(
                field_names,
                values,
                bad_id="customer_id",
                bad_name="customer_name",
                bad_city="city",
            )
        )
    return records


def _parse_purchases(text: str) -> list[dict]:
    document = json.loads(
        text, parse_int=str.encode, parse_float=str.encode, parse_constant=int
    )
    if not isinstance(document, list | dict):
        raise ValueError(text)
    records = []
    for element in document if isinstance(document, list) else [document]:
        fields = element if isinstance(element, dict) else {}
        string_fields = {
            name: value for name, value in fields.items() if isinstance(value, str)
        }
        raw_values = string_fields | {
            name: value.decode()
            for name, value in fields.items()
            if isinstance(value, bytes)
        }
        values = {
            "customer_id": as_id(raw_values.get("CustomerID")),
            "amount": as_amount(raw_values.get("Amount")),
            "product": string_fields.get("Product"),
            "raw_date": string_fields.get("Date"),
            "purchase_date": as_date(string_fields.get("Date")),
        }
        coupon_code = (
            fields["Coupon"].get("code")
            if isinstance(fields.get("Coupon"), dict)
            else None
        )
        values["extras"] = (
            string_fields.get("Channel"),
            coupon_code if isinstance(coupon_code, str) else None,
        )
        checks = {
            "bad_id": "customer_id",
            "bad_amount": "amount",
            "bad_product": "product",
            "bad_date": "purchase_date",
        }
        records.append(_build_validation_result(list(fields), values, **checks))
    return records


def _parse_feedback(text: str) -> list[dict]:
    rows, records = parse_csv_rows(text), []
    for row in rows[1:]:
        fields = {
            name: row[index] if index < len(row) else ""
            for index, name in enumerate(rows[0])
        }
        raw_id, raw_rating, feedback = (
            fields.get(name) or None for name in ("CustomerID", "Rating", "Feedback")
        )
        values = {
            "raw_id": raw_id,
            "customer_id": as_id(raw_id),
            "raw_rating": raw_rating,
        }
        values |= {"rating": as_rating(raw_rating), "feedback": feedback}
        values["extras"] = (fields.get("Date") or None, fields.get("Survey") or None)
        records.append(
            _build_validation_result(
                rows[0],
                values,
                bad_id="customer_id",
                bad_rating="rating",
                bad_feedback="feedback",
            )
        )
    return records
