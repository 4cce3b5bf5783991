SELECT * FROM standardize_codes WHERE field = 'country'
