SELECT first_name, last_name, min(date_opened) AS oldest_opened_date
FROM accounts
JOIN customers USING (customer_id)
WHERE account_status = 'Open'
GROUP BY ALL
ORDER BY oldest_opened_date, last_name, first_name
LIMIT 10
