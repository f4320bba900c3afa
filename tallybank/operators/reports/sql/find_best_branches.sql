WITH totals AS (
    SELECT branch_id, branch_name, sum(rating)::BIGINT AS total, count(*) AS n
    FROM feedback
    JOIN employees USING (employee_id)
    JOIN branches USING (branch_id)
    GROUP BY ALL
)
SELECT branch_id,
       branch_name,
       (sign(total) * ((20 * abs(total) + n) // (2 * n)) * 0.1)::DECIMAL(11, 1) AS average_rating
FROM totals
ORDER BY average_rating DESC, branch_id
LIMIT 7
