"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with a general interface, and below it the
query that applies the operator to the corpus tables of a folder.
"""
