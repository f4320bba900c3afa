WITH totals AS (
    SELECT last_name, first_name, speciality, sum(rating)::BIGINT AS total, count(*) AS n
    FROM feedback
    JOIN employees USING (employee_id)
    GROUP BY ALL
)
SELECT last_name,
       first_name,
       speciality,
       (sign(total) * ((20 * abs(total) + n) // (2 * n)) * 0.1)::DECIMAL(11, 1) AS avg_rating,
       n AS rating_count
FROM totals
WHERE 2 * total <= 7 * n
