"""Preparing text and embeddings for model training: sharding, deduplication,
tokenizing, licence scans, decontamination and toxicity scores."""
