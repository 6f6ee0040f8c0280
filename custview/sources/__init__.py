"""Data readers. Every input has an explicit schema; nothing is inferred from the data."""
