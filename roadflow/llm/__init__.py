"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
holds the runnable jobs over a folder of tables.
"""
