"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless stated otherwise, documents have `doc_id` and
`text` columns, and any other columns are ignored.
"""
