"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (or conversations);
``queries`` applies them to the tables of a folder.
"""
