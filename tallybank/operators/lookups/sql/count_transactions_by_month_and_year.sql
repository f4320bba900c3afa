WITH questions AS (
    SELECT DISTINCT seq, customer_id, target_month, target_year FROM bank_commands WHERE kind = 'ask_count'
), owned AS (
    SELECT customer_id, month(transaction_date) AS month, year(transaction_date) AS year
    FROM card_transactions
    JOIN bank_cards ON card_id = bank_card_id
    JOIN accounts USING (account_id)
    JOIN customers USING (customer_id)
)
SELECT q.*, count(o.customer_id) AS transaction_count
FROM questions q
LEFT JOIN owned o ON o.customer_id = q.customer_id AND month = target_month AND year = target_year
GROUP BY ALL
