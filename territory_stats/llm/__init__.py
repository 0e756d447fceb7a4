"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- A null ``doc_id`` is preserved, and ranks last when choosing which row to keep.
- Every input row gets a result, even if it duplicates another row's id, text or both.
- Other columns are never read, so their names and nulls don't matter. The ``drop_*`` functions
  return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
