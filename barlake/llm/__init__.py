"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that runs it over a folder of
tables.  The texts come as a ``documents`` table (doc_id, text, lang, source,
n_chars); benchmark items and quality labels come as tables beside it.
"""
