"""Fuzzy matching and entity resolution for mistyped IDs, mistyped codes and duplicate customer accounts."""
