SELECT customer_id,
       first_name || ' ' || last_name AS full_name,
       transaction_id,
       month(transaction_date)::INTEGER AS transaction_month,
       amount::DECIMAL(38, 2) AS total_withdrawal_amount
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
JOIN transaction_types USING (transaction_type_id)
WHERE type_name = 'Withdrawal' AND year(transaction_date) = 2023
QUALIFY rank() OVER (PARTITION BY month(transaction_date) ORDER BY amount DESC) = 1
