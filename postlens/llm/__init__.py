"""Text corpus preparation for language-model training: filtering, deduplication, search, tokenisation and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents preserve their
other columns, and an output column overwrites an input column of the same name.
"""
