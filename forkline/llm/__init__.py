"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and return a DataFrame. Each module holds one operator and the
function that applies it to a folder of tables.
"""
