SELECT customer_id, first_name, last_name, account_number
FROM accounts
JOIN customers USING (customer_id)
ANTI JOIN bank_cards USING (account_id)
