"""Preparation of text corpora: filtering, deduplication, scoring and encoding of documents."""
