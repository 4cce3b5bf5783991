SELECT * FROM target_violations
WHERE rule_id IN ('C-CREDIT-02', 'P-PRICE-02', 'O-QTY-01', 'O-QTY-02', 'O-PRICE-01', 'O-DISC-01')
