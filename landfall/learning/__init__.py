"""Machine learning on migrated data: ticket routing, segment imputation, order anomaly detection and rule mining."""
