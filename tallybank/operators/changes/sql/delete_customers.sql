WITH in_use AS (
    SELECT customer_id FROM accounts
    UNION SELECT customer_id FROM service_requests
    UNION SELECT customer_id FROM feedback
), decided AS (
    SELECT seq,
           customer_id,
           CASE
               WHEN customers.customer_id IS NULL THEN 'customer_not_found'
               WHEN in_use.customer_id IS NOT NULL THEN 'still_referenced'
               WHEN seq > min(seq) OVER (PARTITION BY customer_id) THEN 'customer_not_found'
           END AS reason
    FROM (SELECT DISTINCT seq, customer_id FROM bank_commands WHERE kind = 'delete_customer')
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN in_use USING (customer_id)
)
SELECT seq, customer_id, reason IS NULL AS accepted, reason FROM decided
