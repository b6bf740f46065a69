"""Preparing text corpora for training: filtering, deduplication, tokenizing and scoring."""
