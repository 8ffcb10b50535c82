"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame with `doc_id` and `text` and, unless documented otherwise, follows these rules:

- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Input columns pass through, unless overwritten by an output column of the same name.
- Null text is treated as an empty string, and texts are never truncated on read.
- `doc_id` is nullable and need not be unique.
"""
