"""Defect tracking: reconcile manually maintained, record-level tickets with a run's exceptions."""
