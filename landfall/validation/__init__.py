"""Business rule validation and exception logging for loaded rows."""
