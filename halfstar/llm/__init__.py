"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules:

* Null texts are treated as empty, and texts of any length are processed without truncation.
* Empty input produces an empty result with the usual schema.
* Reports read only the columns they need, and filters return the input columns unchanged, so extra
  columns never collide with an operator's internal columns, regardless of their names.
* Row-wise operators pass null ids through and return one result for each duplicate row.
  Operators that relate documents by id first apply `corpus.deduplicate_by_id`.

Nothing else in the library depends on this package.
"""
