"""Operators that turn a table of documents into training data for a language model.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and a null ``doc_id`` is treated as a regular id;
- each input row produces its own result, so duplicates are preserved and empty input produces empty output;
- extra columns are ignored regardless of name, and operators that return documents pass them through unchanged;
- texts are never split or truncated. A task processes a few megabytes at a time, or a single text if it is larger.
"""
