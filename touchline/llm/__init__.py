"""Preparing text corpora for training language models: extraction, filtering, packing, storage."""
