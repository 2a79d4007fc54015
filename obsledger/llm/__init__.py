"""Operators that prepare text corpora for training language models.

Each module holds one operator with an interface of its own; ``queries`` applies them to
the ``documents``, ``pages``, ``embeddings`` and ``conversations`` tables.
"""
