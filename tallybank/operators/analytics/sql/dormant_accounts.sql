SELECT account_id,
       customer_id,
       balance,
       count(DISTINCT card_id) AS card_count,
       max(transaction_date) AS last_transaction_date
FROM accounts
LEFT JOIN bank_cards USING (account_id)
LEFT JOIN card_transactions ON bank_card_id = card_id
WHERE account_status = 'Open'
GROUP BY ALL
HAVING count(*) FILTER (transaction_date >= DATE '2023-09-30') = 0
