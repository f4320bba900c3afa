WITH totals AS (SELECT employee_id, sum(rating)::BIGINT AS total, count(*) AS n FROM feedback GROUP BY ALL)
SELECT employee_id,
       first_name || ' ' || last_name AS employee_name,
       (sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS average_rating,
       n AS feedback_count
FROM totals
JOIN employees USING (employee_id)
