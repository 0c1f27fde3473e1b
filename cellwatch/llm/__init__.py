"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and
``html``. Unless documented otherwise, all operators handle edge cases in the same way:

- Null text is treated as empty, and invalid UTF-8 sequences are replaced with U+FFFD.
- Text is never truncated. A task needs enough memory for one batch or its longest text.
- Null and duplicate ids pass through unchanged, and each duplicate row gets its own result.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Operators that return the input documents
  preserve those columns unchanged.
"""
