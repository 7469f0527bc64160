"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to the corpus tables
(``documents``, ``pages``, ``labels``). Nothing outside this package imports it.
"""
