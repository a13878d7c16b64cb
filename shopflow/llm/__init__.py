"""Preparation of language-model training data: deduplication, scoring,
formatting, mixing and tokenisation of document collections.

Nothing else in the library imports this subpackage.
"""
