SELECT * FROM target_violations WHERE rule_id IN ('C-CREDIT-01', 'C-DATE-01', 'P-PRICE-01', 'O-DATE-01')
