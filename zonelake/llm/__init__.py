"""Operators that prepare a text corpus for training language models.

Each operator takes a documents table with ``doc_id`` and ``text`` columns, ignores columns it does
not reference, and processes the full text. Nothing else in the library depends on this package.
"""
