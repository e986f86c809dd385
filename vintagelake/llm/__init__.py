"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text`` column. Words are delimited by ASCII whitespace (space and U+0009 to U+000D).
"""
