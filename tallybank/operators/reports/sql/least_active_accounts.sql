SELECT customer_id,
       last_name || ' ' || first_name AS customer_name,
       account_id,
       account_number,
       count(*) AS transaction_count
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
WHERE transaction_date >= DATE '2023-09-30'
GROUP BY ALL
ORDER BY transaction_count, account_id
LIMIT 10
