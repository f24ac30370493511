"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with a numeric ``doc_id`` column and a ``text`` column. Operators select their input columns
by name, so extra columns don't affect them. ``jobs`` applies each operator to stored tables with production settings.
"""
