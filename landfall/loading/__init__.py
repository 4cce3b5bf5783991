"""Load raw extracts into typed target tables: land, reject, deduplicate, conform and assign surrogate keys."""
