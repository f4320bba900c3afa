SELECT * EXCLUDE (transaction_id),
       count(*) AS copies,
       min(transaction_id) AS first_transaction_id,
       max(transaction_id) AS last_transaction_id
FROM card_transactions
GROUP BY ALL
HAVING copies > 1
