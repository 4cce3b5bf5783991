SELECT * FROM target_violations WHERE rule_id = 'C-EMAIL-01'
