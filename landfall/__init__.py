"""Landfall: land, conform, validate and reconcile legacy extracts with Spark."""

__version__ = "0.1.0"
