"""Readers and writers: source tables, landing folders and stored layers."""
