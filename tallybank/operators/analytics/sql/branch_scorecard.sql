WITH staff AS (
    SELECT branch_id, count(*) AS people FROM employees GROUP BY ALL
), waiting AS (
    SELECT branch_id, count(*) AS still_open FROM service_requests WHERE request_status = 'Open' GROUP BY ALL
), done AS (
    SELECT branch_id,
           count(*) AS closed,
           count(*) FILTER (date_resolved - date_requested > 20) AS slow,
           sum(date_resolved - date_requested)::BIGINT AS days,
           count(date_resolved) AS dated
    FROM service_requests
    WHERE request_status = 'Closed'
    GROUP BY ALL
), rated AS (
    SELECT branch_id, sum(rating)::BIGINT AS total, count(*) AS n
    FROM feedback
    JOIN employees USING (employee_id)
    GROUP BY ALL
), held AS (
    SELECT city_id, sum(balance) AS local_balance FROM accounts JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT branch_id,
       branch_name,
       coalesce(people, 0) AS staff_count,
       coalesce(still_open, 0) AS open_count,
       coalesce(closed, 0) AS closed_count,
       coalesce(slow, 0) AS slow_count,
       (sign(days) * ((200 * abs(days) + dated) // nullif(2 * dated, 0)) * 0.01)::DECIMAL(12, 2) AS mean_days,
       (sign(total) * ((20 * abs(total) + n) // (2 * n)) * 0.1)::DECIMAL(11, 1) AS average_rating,
       local_balance
FROM branches
LEFT JOIN staff USING (branch_id)
LEFT JOIN waiting USING (branch_id)
LEFT JOIN done USING (branch_id)
LEFT JOIN rated USING (branch_id)
LEFT JOIN held USING (city_id)
