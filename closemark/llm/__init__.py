"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize, pack and shard.

Nothing else in the library imports this package.
"""
