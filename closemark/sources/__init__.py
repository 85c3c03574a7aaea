"""Readers and writers for price files, bulk downloads, ZIP archives, trade feeds and stored tables."""
