"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string. Texts are always processed in full, regardless of length.
- Every input row produces one output row. This includes rows with a null or duplicate ``doc_id``, which are
  distinguished by their text. Rows with the same id and text get the same result.
- Where order matters, documents are sorted by ``doc_id`` with nulls last, then by a hash of their text.
- Other columns pass through, including nulls. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
