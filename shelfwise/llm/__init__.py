"""Operators that prepare, search and score text corpora for language-model training."""
