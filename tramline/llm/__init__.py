"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents, pages or vectors,
and the job that runs it over a folder of stored tables.
"""
