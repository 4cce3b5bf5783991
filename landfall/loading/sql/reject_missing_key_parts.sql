SELECT * FROM reject_missing_key WHERE entity = 'orders'
