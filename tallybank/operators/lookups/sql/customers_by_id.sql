SELECT seq, customers.*
FROM (SELECT DISTINCT seq, customer_id FROM bank_commands WHERE kind = 'ask_customer')
JOIN customers USING (customer_id)
