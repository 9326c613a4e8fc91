"""Corpus deduplication: near-duplicate documents, repeated passages and similar embeddings."""
