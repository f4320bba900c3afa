WITH held AS (
    SELECT customer_id, count(*) AS accounts, sum(balance) AS total_balance FROM accounts GROUP BY ALL
), carded AS (
    SELECT customer_id, count(*) AS cards FROM bank_cards JOIN accounts USING (account_id) GROUP BY ALL
), spent AS (
    SELECT customer_id, count(*) AS transactions, sum(amount) AS turnover, max(transaction_date) AS latest
    FROM card_transactions
    JOIN bank_cards ON card_id = bank_card_id
    JOIN accounts USING (account_id)
    GROUP BY ALL
), asked AS (
    SELECT customer_id, count(*) AS requests, count(*) FILTER (request_status = 'Open') AS waiting
    FROM service_requests
    GROUP BY ALL
), rated AS (
    SELECT customer_id, sum(rating)::BIGINT AS total, count(*) AS n FROM feedback GROUP BY ALL
)
SELECT customer_id,
       first_name || ' ' || last_name AS customer_name,
       coalesce(held.accounts, 0) AS account_count,
       total_balance,
       coalesce(cards, 0) AS card_count,
       coalesce(transactions, 0) AS transaction_count,
       turnover,
       latest AS last_transaction_date,
       coalesce(requests, 0) AS request_count,
       coalesce(waiting, 0) AS open_request_count,
       (sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS average_rating
FROM customers
LEFT JOIN held USING (customer_id)
LEFT JOIN carded USING (customer_id)
LEFT JOIN spent USING (customer_id)
LEFT JOIN asked USING (customer_id)
LEFT JOIN rated USING (customer_id)
