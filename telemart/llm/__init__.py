"""Preparing text for training: reading archives, extracting, filtering, deduplicating, packing.

The modules here use the rest of the library; nothing outside this package imports it.
"""
