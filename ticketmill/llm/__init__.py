"""Text corpus preparation for LLM training: filtering, deduplication, scoring, packing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. The following
conventions apply unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- "Earlier" means a lower ``doc_id``. Null IDs sort last, and ties are broken by text hash.
- Rows with the same ID and text are treated as one document, and each row receives that document's result.
- Other columns do not affect the result. Output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

from ticketmill.workers import pickle_module_by_value

pickle_module_by_value(__name__)
