"""Text preparation for language model training: filtering, deduplication, search, tokenization and archiving.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other columns,
so extra columns cannot cause name collisions. Operators that filter or rewrite documents pass extra columns through
unchanged. Empty input produces empty output. Each operator's docstring describes how it handles nulls and
duplicate rows.

Nothing else in the library imports this subpackage.
"""
