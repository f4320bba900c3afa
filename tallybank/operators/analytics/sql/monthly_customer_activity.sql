SELECT customer_id,
       date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS transaction_count,
       sum(amount) AS turnover
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
GROUP BY ALL
