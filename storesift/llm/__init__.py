"""Operators that prepare collected texts as training data for language models.

They take DataFrames of documents with `doc_id` and `text` columns. `queries` applies each
operator to a directory of tables. Nothing else in storesift depends on this package.
"""
