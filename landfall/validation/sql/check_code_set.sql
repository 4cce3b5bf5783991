SELECT * FROM target_violations WHERE rule_id IN ('C-SEG-01', 'P-CCY-01', 'O-STATUS-01')
