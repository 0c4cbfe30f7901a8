"""Preparation of large text collections for language-model training.

Each module holds one operator over tables of documents or pages; ``queries`` applies them to
the tables of a data folder.
"""
