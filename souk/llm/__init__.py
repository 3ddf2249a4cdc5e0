"""Text-corpus operators for preparing language-model training data.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to
the ``documents``, ``labels`` and ``embeddings`` tables of a folder.
"""
