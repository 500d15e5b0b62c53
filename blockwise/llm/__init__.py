"""Corpus preparation for language-model training: filtering, deduplication, tokenising, archives."""
