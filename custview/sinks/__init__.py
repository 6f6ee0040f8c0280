"""Data writers. Writes are atomic for readers and never delete existing files."""
