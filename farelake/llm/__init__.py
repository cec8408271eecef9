"""Operators that turn raw documents, pages, conversations and embeddings into training data for language models."""
