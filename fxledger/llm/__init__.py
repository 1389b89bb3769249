"""Corpus operators for language-model training data: deduplication,
decontamination, quality filtering, tokenisation, packing and search."""
