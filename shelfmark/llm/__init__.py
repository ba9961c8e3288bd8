"""Operators that turn crawled pages and raw documents into a corpus for training language models.

They take DataFrames with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``, and
handle edge cases consistently:

- Null text is treated as empty. Text is never truncated, so a task's memory usage is proportional
  to its longest text.
- Rows with the same id and text produce the same results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns pass the existing ones through
  and overwrite any with the same name as an added column.
"""
