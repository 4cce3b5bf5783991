"""Prepare a text corpus for language model training: filtering, scanning, deduplication and packing."""
