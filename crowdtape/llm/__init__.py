"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

The rest of the library does not depend on this package.
"""
