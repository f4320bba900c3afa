SELECT bank_card_id,
       account_id,
       expiration_date,
       count(*) AS transaction_count,
       sum(amount) AS turnover,
       max(transaction_date) AS last_transaction_date
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
WHERE transaction_date > expiration_date
GROUP BY ALL
