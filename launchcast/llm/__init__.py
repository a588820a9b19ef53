"""Text corpus preparation for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- Null text is treated as empty. Texts are processed whole; task memory scales with the longest text, not table size.
- Each input row produces one output row, so empty input produces empty output.
- Documents are ordered by ``doc_id`` (nulls last), then by text hash. Rows that match on both are duplicates of one
  document, and all of them get the same result.
- Other columns, null or not, are ignored. A column whose name collides with an output or temporary column is replaced.
"""
