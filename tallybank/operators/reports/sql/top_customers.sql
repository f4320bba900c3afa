SELECT customer_id,
       first_name || ' ' || last_name AS customer_name,
       sum(amount) AS total_transaction_amount
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
GROUP BY ALL
