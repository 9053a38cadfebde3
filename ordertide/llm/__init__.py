"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Other columns are never read, so their names cannot collide with an operator's own columns.
- Empty input produces an empty result with the usual schema.
- Row-wise operators return a result for every row, including duplicates and rows with a null id.
- Operators that compare documents drop rows with a null id and deduplicate by id, keeping the
  lexicographically greatest text.
"""
