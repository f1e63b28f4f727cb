"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- an operator reads only its documented columns, so other columns may have any name;
- null text is treated as empty, and long text is never truncated;
- each input row produces one output row, including duplicate rows and rows with null ids;
- empty input produces an empty result with the usual schema.

``jobs`` runs each operator on a directory of tables. Nothing else in the library imports this package.
"""
