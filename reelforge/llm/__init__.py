"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators handle edge cases the same way:

- Documents are keyed by `doc_id`. Rows with a null key are dropped, and deduplication keeps the
  row with the greatest text. The same applies to vectors, which are keyed by `vec_id`.
- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are never
  truncated.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
