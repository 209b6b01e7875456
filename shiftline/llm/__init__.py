"""Prepare text corpora for training language models: filter, deduplicate, mix, encode and pack."""
