"""Structured Streaming jobs that load extracts incrementally as they arrive."""
