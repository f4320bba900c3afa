SELECT 'feedback' AS table_name, 'rating' AS column_name, feedback_id AS row_id, rating AS value
FROM feedback
WHERE rating NOT BETWEEN 1 AND 5
