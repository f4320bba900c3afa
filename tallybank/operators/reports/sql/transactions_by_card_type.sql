SELECT card_type, count(*) AS total_transactions
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
WHERE transaction_date >= DATE '2023-06-30'
GROUP BY ALL
