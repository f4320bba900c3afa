SELECT transaction_id,
       first_name || ' ' || last_name AS customer_name,
       account_number,
       type_name AS transaction_type,
       amount,
       transaction_date,
       coalesce(counterpart_name, 'N/A') AS counterpart_name,
       counterpart_card_number
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
JOIN transaction_types USING (transaction_type_id)
LEFT JOIN transaction_counterparts USING (counterpart_id)
