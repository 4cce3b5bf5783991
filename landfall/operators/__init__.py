"""Skew-tolerant DataFrame operators with no migration-specific logic."""
