"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator takes a
DataFrame with ``doc_id`` and ``text``, reads no other column, and treats null text as empty.
"""
