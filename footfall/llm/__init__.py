"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization, archiving.

Operators take a DataFrame of documents with `doc_id` and `text` columns. They read only their documented columns,
so other columns may have any name. Nothing else in the library depends on this package.
"""
