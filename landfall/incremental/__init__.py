"""Incremental loading: update target tables batch by batch without a full rebuild."""
