"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. All
operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Every row is a separate document, even if its `doc_id` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Functions that compute document features return only `doc_id` and their own columns, and functions
  that filter documents return the input columns unchanged, so other column names cannot collide.
"""
