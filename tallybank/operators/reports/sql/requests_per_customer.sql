SELECT first_name, last_name, count(*) AS request_count
FROM service_requests
LEFT JOIN customers USING (customer_id)
GROUP BY customers.customer_id, first_name, last_name
