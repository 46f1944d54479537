"""Preparing text corpora for training language models: scoring, deduplication, privacy, mixing, encoding."""
