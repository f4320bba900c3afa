SELECT first_name, last_name, count(*) AS transaction_count
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
WHERE transaction_date >= DATE '2023-11-30'
GROUP BY customer_id, first_name, last_name
ORDER BY transaction_count DESC, customer_id
LIMIT 5
