"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; ``jobs`` applies them
to the stored ``documents``, ``pages`` and ``embeddings`` tables.
"""
