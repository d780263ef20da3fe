"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages or vectors, as
functions from DataFrame to DataFrame; ``jobs`` applies them to whole tables.
"""
