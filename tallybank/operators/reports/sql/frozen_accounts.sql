SELECT customer_id, last_name, first_name, account_id, account_number
FROM accounts
JOIN customers USING (customer_id)
WHERE account_status = 'Frozen'
