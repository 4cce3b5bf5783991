"""Source data profiling before mapping: columns, values, keys and relationships."""
