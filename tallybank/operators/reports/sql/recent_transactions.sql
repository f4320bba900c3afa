SELECT transaction_id,
       first_name || ' ' || last_name AS customer_name,
       card_number,
       type_name AS transaction_type,
       transaction_date
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
JOIN transaction_types USING (transaction_type_id)
WHERE transaction_date >= DATE '2023-11-30'
