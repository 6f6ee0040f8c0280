"""Operators that prepare text corpora for training language models.

The input is a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. All operators follow these
conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- A ``doc_id`` identifies one document, so rows with the same id must be exact duplicates.
- Row-level operators return one row per input row, regardless of its id. Operators that compare documents return one
  row per id and exclude rows with a null id, since those cannot be referenced.
- Other columns are never read, regardless of their names. Functions that return documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
