"""Operators that turn a corpus of documents, pages and embeddings into training data."""
