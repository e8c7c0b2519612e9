"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with the columns `doc_id` and `text`. Unless documented
otherwise, null texts are treated as empty, texts are never truncated, other columns are ignored
regardless of name, each input row produces one output row, and empty input produces empty output.
"""
