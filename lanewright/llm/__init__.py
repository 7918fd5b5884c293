"""Prepare text and embeddings for model training: filtering, deduplication, tokenization, packing and sharding."""
