"""Operators for preparing language-model training corpora.

Each module holds one operator over DataFrames of documents; ``queries`` applies them to the
standard tables and returns their digests.
"""
