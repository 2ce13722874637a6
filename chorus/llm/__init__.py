"""Operators that prepare text for training language models.

Each module holds one operator on a ``documents``, ``pages`` or
``embeddings`` table; ``jobs`` reads the tables and applies them.
"""
