"""Operators for preparing text corpora and embeddings for model training.

Each operator is a column function or a DataFrame function with an interface
of its own; :mod:`petrel.llm.queries` applies them to the ``documents`` and
``embeddings`` tables.
"""
