"""Operators that turn a corpus of documents into language-model training data."""
