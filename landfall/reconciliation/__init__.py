"""Source-to-target reconciliation: row counts, control totals and table diffs."""
