"""Preparing text corpora for training: filtering, deduplication, screening, mixing and chat formatting."""
