"""Text corpus preparation for language-model training: archives, filters, deduplication, mixing.

Operators read only their documented columns (``doc_id``, ``text``, ...) and tolerate any others.
Per-document operators are column functions, so they add no shuffle and introduce no column names
of their own. Nothing else in the library depends on this package.
"""
