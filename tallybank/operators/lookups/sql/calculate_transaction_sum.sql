WITH questions AS (
    SELECT DISTINCT seq, customer_id, date_from, date_to FROM bank_commands WHERE kind = 'ask_sum'
), owned AS (
    SELECT customer_id, transaction_date, amount
    FROM card_transactions
    JOIN bank_cards ON card_id = bank_card_id
    JOIN accounts USING (account_id)
    JOIN customers USING (customer_id)
)
SELECT q.*, sum(amount) AS total_amount
FROM questions q
LEFT JOIN owned o ON o.customer_id = q.customer_id AND transaction_date BETWEEN date_from AND date_to
GROUP BY ALL
