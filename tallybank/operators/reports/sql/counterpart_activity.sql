SELECT counterpart_name, count(*) AS total_transactions
FROM card_transactions
JOIN transaction_counterparts USING (counterpart_id)
WHERE year(transaction_date) = 2023
GROUP BY ALL
