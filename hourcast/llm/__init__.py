"""Operators that prepare large text corpora and embeddings for model training."""
