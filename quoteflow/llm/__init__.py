"""Text corpus preprocessing for language-model training.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Each works
row by row, so IDs may be null or duplicated. Nothing else in quoteflow depends on this package.
"""
