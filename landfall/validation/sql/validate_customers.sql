SELECT * FROM target_violations JOIN rule_messages USING (rule_id) WHERE entity = 'customers'
