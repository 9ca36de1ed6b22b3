"""Preparing text, pages and vectors for language-model training.

Every operator takes and returns DataFrames. ``jobs`` applies them to the
tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of a folder.
"""
