"""Continuous ingestion and maintenance of the stored layers."""
