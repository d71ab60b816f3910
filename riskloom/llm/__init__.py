"""Text corpus preparation for language-model training: extraction, scoring, deduplication, mixing, tokenization.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Per-document operators are column
functions, so they are unaffected by ids, duplicate rows and other columns. Nothing else in the library imports
this package.
"""
