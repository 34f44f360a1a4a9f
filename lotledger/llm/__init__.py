"""Preparation of text corpora for training: deduplication, filtering, mixing and archives."""
