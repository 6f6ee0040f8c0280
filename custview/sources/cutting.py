"""Parse an uploaded file into records. This runs inside Spark tasks and does no record-level validation.

Spark's built-in readers are too permissive: they hide problems that the validator must detect. They
return partial results from truncated files, ignore text after a JSON document, don't distinguish
the string "5" from the number 5, and match CSV columns by position rather than by each file's header.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from custview.feeds import (
    CUSTOMERS,
    FEEDBACK,
    PURCHASES,
    SOURCE_KEY_FIELD,
    UPLOAD_FIELD,
    XML_ROW_TAG,
)
from custview.functions.text import REPLACEMENT_CHAR
from custview.session import register_pickle_by_value

# File processing statuses.
PROCESSED = "processed"
IGNORED = "ignored"
UNREADABLE = "unreadable"
UNPARSEABLE = "unparseable"
CORRUPT_STATUSES = (UNREADABLE, UNPARSEABLE)

# Common parsers reject deeper nesting and longer tags or names, so zones store such content as text.
MAX_DEPTH = 64
MAX_XML_TAG_CHARS = 1_000
MAX_JSON_NAME_CHARS = 10_000

_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_XML_PREFIXES = {"http://www.w3.org/XML/1998/namespace": "xml"}
_XML_FIELDS = tuple(CUSTOMERS.required)
_CSV_FIELDS = tuple(FEEDBACK.required)
_JSON_FIELDS = tuple(PURCHASES.required)
_JSON_NUMBER_FIELDS = ("CustomerID", "Amount")
_JSON_PUNCTUATION = re.compile(r"\s*[\[{,:]\s*")
_JSON_STRING_OR_BRACKET = re.compile(r""""(?:[^"\\]|\\.)*+"?(\s*:)?|[\[\]{}]""")
_JSON_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_SURROGATE = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")
_BARE_CR = re.compile(r"\r(?!\n)")
# Decoded UTF-8 never contains surrogates, so one is safe to use as a placeholder.
_CR_PLACEHOLDER = chr(0xD800)
# Upper bound on the length of a Spark string.
_MAX_CSV_FIELD_CHARS = 2**31 - 1

register_pickle_by_value(__name__)


class Origin(NamedTuple):
    """Lineage metadata identifying the upload that a record came from."""

    upload_id: int
    source_key: str


class Record(NamedTuple):
    """A record parsed from a file.

    Attributes:
        fields: All field values by name; None for a field with no usable text.
        zone_text: The record serialized for zone storage in its feed's format, including extra fields.
        zone_header: The header line for a CSV ``zone_text``.
    """

    fields: dict[str, str | None]
    zone_text: str | None = None
    zone_header: str | None = None


def parse_file(
    feed: str | None, content: bytes, origin: Origin | None = None
) -> tuple[str, list[Record]]:
    """Return a file's status and records. A corrupt file yields no records, even those before the error.

    ``zone_text`` takes extra work to build and includes lineage, so it is set only when ``origin`` is given.
    """
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return UNREADABLE, []
    if feed is None:
        return IGNORED, []
    try:
        return PROCESSED, list(_PARSERS[feed](text, origin))
    except (json.JSONDecodeError, ElementTree.ParseError):
        return UNPARSEABLE, []


def parse_json_members(text: str) -> dict[str, tuple[object, str]]:
    """Map each key of a non-empty JSON object to its decoded value and raw text. The last duplicate key wins."""
    decoder, members, end = _json_decoder(), {}, 0
    shallow_text = (
        _blank_deep_values(text, decoder)
        if text.count("[") + text.count("{") > MAX_DEPTH
        else text
    )
    while delimiter := _JSON_PUNCTUATION.match(shallow_text, end):
        name, end = decoder.raw_decode(shallow_text, delimiter.end())
        start = _JSON_PUNCTUATION.match(shallow_text, end).end()
        value, end = decoder.raw_decode(shallow_text, start)
        members[name] = value, text[start:end]
    return members


def json_text(name: str, value: object) -> str | None:
    """Return a decoded JSON value as text, or None if it has the wrong type for the field."""
    is_valid_type = type(value) is str or (
        type(value) is _NumberText and name in _JSON_NUMBER_FIELDS
    )
    return _replace_surrogates(value) if is_valid_type else None


def parse_csv_rows(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield non-empty CSV rows. Bare carriage returns are masked so they aren't read as line terminators."""
    csv.field_size_limit(max(csv.field_size_limit(), _MAX_CSV_FIELD_CHARS))
    for row in filter(
        None, csv.reader(_BARE_CR.sub(_CR_PLACEHOLDER, line) for line in lines)
    ):
        yield [value.replace(_CR_PLACEHOLDER, "\r") for value in row]


def _parse_xml(text: str, origin: Origin | None) -> Iterator[Record]:
    """Yield one record per row element at any depth below the root. The first duplicate child tag wins."""
    root = ElementTree.fromstring(text)
    source_key = origin and _INVALID_XML_CHARS.sub(REPLACEMENT_CHAR, origin.source_key)
    lineage_attrs = origin and {
        UPLOAD_FIELD: str(origin.upload_id),
        SOURCE_KEY_FIELD: source_key,
    }
    default_start_tag = lineage_attrs and _xml_tags(XML_ROW_TAG, lineage_attrs)[0]
    for element in root.iter(XML_ROW_TAG):
        if element is root:
            continue
        first_child_by_tag = {child.tag: child for child in reversed(element)}
        fields = {name: child.text for name, child in first_child_by_tag.items()}
        if origin is None:
            yield Record(fields)
            continue
        start_tag = default_start_tag
        if element.attrib:
            original_tag = _xml_tags(XML_ROW_TAG, element.attrib)[0]
            fits_limit = len(original_tag) <= MAX_XML_TAG_CHARS
            start_tag = (
                _xml_tags(XML_ROW_TAG, element.attrib | lineage_attrs)[0]
                if fits_limit
                else start_tag + escape(original_tag)
            )
        yield Record(
            fields,
            f"{start_tag}{_serialize_xml_body(element, first_child_by_tag)}</{XML_ROW_TAG}>".replace(
                "\r", "&#13;"
            ),
        )


def _serialize_xml_body(
    element: ElementTree.Element, first_child_by_tag: dict[str, ElementTree.Element]
) -> str:
    """Serialize a row's children. Required fields go first as plain elements, so all readers get the same values."""
    required_children = [
        first_child_by_tag[name] for name in _XML_FIELDS if name in first_child_by_tag
    ]
    required_xml = [
        f"<{child.tag}>{escape(child.text or '')}</{child.tag}>"
        for child in required_children
    ]
    return "".join(
        required_xml
        + [
            _serialize_xml_element(child)
            for child in element
            if not (child in required_children and _is_simple_element(child))
        ]
    )


def _serialize_xml_element(element: ElementTree.Element) -> str:
    """Serialize an element and its descendants. The standard serializer is recursive and fails on deep nesting."""
    if _is_simple_element(element):
        return f"<{element.tag}>{escape(element.text or '')}</{element.tag}>"
    parts, stack = [], [(element, 1)]
    while stack:
        item, depth = stack.pop()
        if not isinstance(item, str):
            start_tag, end_tag = _xml_tags(item.tag, item.attrib)
            depth += MAX_DEPTH * (len(start_tag) > MAX_XML_TAG_CHARS)
            stack += [
                (end_tag + escape(item.tail or ""), depth),
                *((child, depth + 1) for child in reversed(item)),
            ]
            item = start_tag + escape(item.text or "")
        parts.append(item if depth <= MAX_DEPTH else escape(item))
    return "".join(parts)


def _xml_tags(tag: str, attributes: Mapping[str, str]) -> tuple[str, str]:
    """Return an element's start and end tags, declaring any namespaces it uses in the start tag."""
    prefix_by_uri: dict[str, str] = {}

    def qualify_name(name: str) -> str:
        uri, has_namespace, local_name = name.removeprefix("{").rpartition("}")
        if not has_namespace:
            return name
        return (
            _XML_PREFIXES.get(uri)
            or prefix_by_uri.setdefault(uri, f"ns{len(prefix_by_uri)}")
        ) + f":{local_name}"

    name, attr_pairs = qualify_name(tag), [
        (qualify_name(key), value) for key, value in attributes.items()
    ]
    attr_pairs += [(f"xmlns:{prefix}", uri) for uri, prefix in prefix_by_uri.items()]
    return (
        f"<{name}"
        + "".join(f" {key}={quoteattr(value)}" for key, value in attr_pairs)
        + ">",
        f"</{name}>",
    )


def _is_simple_element(element: ElementTree.Element) -> bool:
    """Return whether an element has no children, attributes, namespace or oversized tag."""
    return not (
        len(element)
        or element.attrib
        or element.tag.startswith("{")
        or len(element.tag) >= MAX_XML_TAG_CHARS
    )


class _NumberText(str):
    """The raw text of a JSON number."""


def _reject_constant(name: str) -> None:
    raise json.JSONDecodeError("not a JSON value", name, 0)


def _json_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_NumberText, parse_float=_NumberText, parse_constant=_reject_constant
    )


def _parse_json(text: str, origin: Origin | None) -> Iterator[Record]:
    """Yield one record per array element, or one for a top-level object. Values of the wrong type become None."""
    decoder, shallow_text = _json_decoder(), text
    try:
        elements = decoder.decode(text)
    except RecursionError:
        elements = decoder.decode(shallow_text := _blank_deep_values(text, decoder))
    if isinstance(elements, dict):
        elements = [elements]
        text = f"[{text}]"
        shallow_text = f"[{shallow_text}]"
    elif not isinstance(elements, list):
        raise json.JSONDecodeError("neither an array nor an object", text, 0)
    has_surrogates = _JSON_SURROGATE_ESCAPE.search(text)
    lineage_json = origin and json.dumps(
        {UPLOAD_FIELD: origin.upload_id, SOURCE_KEY_FIELD: origin.source_key}
    )
    end = 0
    for element in elements:
        members = element if isinstance(element, dict) else {}
        fields = {name: json_text(name, value) for name, value in members.items()}
        if has_surrogates:
            fields = {
                _replace_surrogates(name): value for name, value in fields.items()
            }
        if origin is None:
            yield Record(fields)
            continue
        start = _JSON_PUNCTUATION.match(shallow_text, end).end()
        _, end = decoder.raw_decode(shallow_text, start)
        record_json = text[start:end].replace("\n", "").replace("\r", "")
        if len(record_json) > MAX_JSON_NAME_CHARS and _has_long_name(record_json):
            record_json = json.dumps(
                {
                    **{name: fields.get(name) for name in _JSON_FIELDS},
                    "_value": record_json,
                }
            )
        elif not members:
            record_json = f'{{"_value": {record_json}}}'
        yield Record(fields, f"{record_json[:-1]}, {lineage_json[1:]}")


def _blank_deep_values(text: str, decoder: json.JSONDecoder) -> str:
    """Replace values nested beyond MAX_DEPTH with empty arrays, preserving offsets. Validate each, innermost first."""
    fragment_stack = [[]]
    start_offsets = []
    depth = 0
    offset = 0
    for token in _JSON_STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in ("[", "{")
        is_closing = token[0] in ("]", "}")
        depth += is_opening
        if is_opening and depth > MAX_DEPTH:
            fragment_stack[-1].append(text[offset : (offset := token.start())])
            fragment_stack.append([])
            start_offsets.append(offset)
        elif is_closing and depth > MAX_DEPTH:
            decoder.decode(
                "".join(fragment_stack.pop()) + text[offset : (offset := token.end())]
            )
            length = offset - start_offsets.pop()
            fragment_stack[-1].append("[]" if start_offsets else "[]".ljust(length))
        depth -= is_closing
    return "".join(fragment_stack[0]) + ("" if start_offsets else text[offset:])


def _has_long_name(text: str) -> bool:
    return any(
        token[1] and len(token[0]) > MAX_JSON_NAME_CHARS
        for token in _JSON_STRING_OR_BRACKET.finditer(text)
    )


def _replace_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 can't encode."""
    return text if text.isascii() else _SURROGATE.sub(REPLACEMENT_CHAR, text)


def _parse_csv(text: str, origin: Origin | None) -> Iterator[Record]:
    """Yield one record per row using the file's header. Zone output lists the required columns first."""
    rows = parse_csv_rows(io.StringIO(text, newline="\n"))
    header = next(rows, [])
    index_by_name = {name: index for index, name in enumerate(header)}
    extra_indices = sorted(
        set(range(len(header))) - {index_by_name.get(name) for name in _CSV_FIELDS}
    )
    zone_header = _format_csv_line(
        [
            *_CSV_FIELDS,
            UPLOAD_FIELD,
            SOURCE_KEY_FIELD,
            *(header[index] for index in extra_indices),
        ]
    )
    for row in rows:
        row += [""] * (len(header) - len(row))
        fields = {name: value or None for name, value in zip(header, row)}
        if origin is None:
            yield Record(fields)
            continue
        required_values = [fields.get(name) or "" for name in _CSV_FIELDS]
        extra_values = [row[index] for index in extra_indices] + row[len(header) :]
        yield Record(
            fields,
            _format_csv_line(
                [
                    *required_values,
                    str(origin.upload_id),
                    origin.source_key,
                    *extra_values,
                ]
            ),
            zone_header,
        )


def _format_csv_line(values: Sequence[str]) -> str:
    return '"' + '","'.join([value.replace('"', '""') for value in values]) + '"'


_PARSERS = {
    CUSTOMERS.name: _parse_xml,
    PURCHASES.name: _parse_json,
    FEEDBACK.name: _parse_csv,
}
