SELECT customer_id,
       (row_number() OVER latest_first)::INTEGER AS recency_rank,
       type_name AS transaction_type,
       card_number AS bank_card_number,
       transaction_date,
       amount,
       counterpart_card_number
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
JOIN transaction_types USING (transaction_type_id)
JOIN transaction_counterparts USING (counterpart_id)
WINDOW latest_first AS (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC)
QUALIFY recency_rank <= 5
