WITH latest AS (
    SELECT customer_id,
           arg_max(email, seq) AS new_email,
           arg_max(address, seq) AS new_address,
           count(DISTINCT seq) AS updates
    FROM bank_commands
    WHERE kind = 'update_customer' AND length(coalesce(email, '')) <= 255 AND length(coalesce(address, '')) <= 255
    GROUP BY ALL
)
SELECT customer_id,
       coalesce(new_email, email) AS email,
       coalesce(new_address, address) AS address,
       coalesce(updates, 0) AS update_count
FROM customers
LEFT JOIN latest USING (customer_id)
