"""End-to-end jobs that persist their results: the migration and its stages, sign-off, and publishing."""
