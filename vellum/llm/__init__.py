"""Preparation of language-model training text: filtering, deduplication, rewriting and mixing."""
