"""Preparing text corpora for training language models.

Each module is one operator on a table of documents (or conversations); the
job functions in ``jobs`` apply them to the tables of a folder.
"""
