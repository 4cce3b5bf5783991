SELECT * FROM target_violations WHERE rule_id = 'C-DATE-02'
