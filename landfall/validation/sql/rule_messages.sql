SELECT * FROM (VALUES
    ('C-PK-01', 'A key is blank, so the record was not loaded'),
    ('C-EMAIL-01', 'No usable email address'),
    ('C-SEG-01', 'Not one of the agreed segments'),
    ('C-CREDIT-01', 'No readable credit limit'),
    ('C-CREDIT-02', 'The credit limit lies below zero'),
    ('C-DATE-01', 'No readable signup date'),
    ('C-DATE-02', 'The signup comes after the day of the run'),
    ('P-PK-01', 'A key is blank, so the record was not loaded'),
    ('P-PRICE-01', 'No readable list price'),
    ('P-PRICE-02', 'The list price lies below zero'),
    ('P-CCY-01', 'Not one of the traded currencies'),
    ('O-PK-01', 'A key is blank, so the record was not loaded'),
    ('O-FK-01', 'No such customer was loaded'),
    ('O-FK-02', 'No such product was loaded'),
    ('O-QTY-01', 'At least one piece must be ordered'),
    ('O-QTY-02', 'More pieces than is usual'),
    ('O-PRICE-01', 'No price above zero was charged'),
    ('O-DISC-01', 'The discount is no percentage from 0 to 100'),
    ('O-STATUS-01', 'Not one of the order statuses'),
    ('O-DATE-01', 'No readable order date')
) AS listed(rule_id, message)
