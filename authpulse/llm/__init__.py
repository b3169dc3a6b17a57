"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns, and most add columns to it.
Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- All rows are preserved, so duplicate rows produce duplicate results and empty input produces empty output.
- Other columns pass through unchanged, but an output column overwrites any existing column of the same name.
- Offsets are zero-based code point indices, and span ends are exclusive.

Nothing else in the library imports this package, and it is the only one that requires the ``llm`` extras.
"""
