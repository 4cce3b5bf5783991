SELECT * FROM target_violations WHERE rule_id = 'O-FK-01'
