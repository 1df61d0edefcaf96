"""Preparing text corpora for language-model training: extraction, dedup, labels, mixing, tokens."""
