"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Extra columns are ignored, regardless of their names.
- An empty corpus produces an empty result with the usual schema.
- Per-document operators return one result per row, even if ids are duplicated or null.
- Cross-document operators require ids. They drop rows with a null id and deduplicate by id,
  keeping the row with the lexicographically greatest text.
"""
