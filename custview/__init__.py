"""A trusted per-customer view from raw customer, purchase and feedback feeds, on Apache Spark."""

__version__ = "0.1.0"
