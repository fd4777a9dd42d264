"""Operators that turn raw text, pages and embeddings into training data.

Each module holds one operator with its own general interface; ``jobs`` binds
them to the tables of a data folder.
"""
