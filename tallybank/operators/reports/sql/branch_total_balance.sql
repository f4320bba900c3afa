WITH held AS (SELECT city_id, balance FROM accounts JOIN customers USING (customer_id))
SELECT branch_name, sum(balance) AS total_balance
FROM branches
LEFT JOIN held USING (city_id)
GROUP BY ALL
