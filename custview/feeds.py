"""File locations and field mappings for the three input feeds."""

from __future__ import annotations

from dataclasses import dataclass

RAW = "raw"
VALIDATED = "validated"
ERROR = "error"
ZONES = (VALIDATED, ERROR)

XML_ROOT_TAG = "Customers"
XML_ROW_TAG = "Customer"

# Lineage fields that the validator adds to every record it writes: the upload's id and object key.
UPLOAD_FIELD = "_upload_id"
SOURCE_KEY_FIELD = "_source_key"


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of an input feed.

    Attributes:
        name: Feed name used in reports.
        folder: Directory name within each zone.
        file_format: File format, also used as the file extension.
        table: Parquet table containing the unvalidated records.
        required: Fields checked by the validation rules, mapped from source field name to column name.
        optional: The same mapping for known fields that may be missing.
        further: The same mapping for fields that appear only in some files and not in the record tables.
    """

    name: str
    folder: str
    file_format: str
    table: str
    required: dict[str, str]
    optional: dict[str, str]
    further: dict[str, str]

    @property
    def fields(self) -> dict[str, str]:
        """The field-to-column mapping for the record tables, with required fields first."""
        return self.required | self.optional

    @property
    def columns(self) -> list[str]:
        """The column names of the required and optional fields."""
        return list(self.fields.values())

    @property
    def extras(self) -> str:
        """The name of the column that holds a record's undeclared fields as a JSON object."""
        return f"{self.name}_extras"


CUSTOMERS = Feed(
    name="customers",
    folder="customer_details",
    file_format="xml",
    table="customer_records",
    required={"CustomerID": "customer_id", "Name": "customer_name", "City": "city"},
    optional={"Email": "email", "Phone": "phone", "Segment": "segment"},
    further={"LoyaltyTier": "loyalty_tier"},
)
PURCHASES = Feed(
    name="purchases",
    folder="purchases",
    file_format="json",
    table="purchase_records",
    required={
        "CustomerID": "customer_id",
        "Amount": "amount",
        "Product": "product",
        "Date": "purchase_date",
    },
    optional={"Channel": "channel"},
    further={"Coupon/code": "coupon_code"},
)
FEEDBACK = Feed(
    name="feedback",
    folder="feedback",
    file_format="csv",
    table="feedback_records",
    required={"CustomerID": "customer_id", "Rating": "rating", "Feedback": "feedback"},
    optional={"Date": "feedback_date"},
    further={"Survey": "survey"},
)
FEEDS = (CUSTOMERS, PURCHASES, FEEDBACK)
