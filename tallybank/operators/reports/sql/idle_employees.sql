WITH closures AS (
    SELECT employee_id AS closer
    FROM service_requests
    WHERE request_status = 'Closed' AND date_resolved >= DATE '2023-06-30'
)
SELECT employee_id, last_name, first_name
FROM employees
WHERE speciality NOT IN ('Branch Manager', 'General Analyst')
  AND NOT EXISTS (SELECT 1 FROM closures WHERE closer = employee_id OR closer IS NULL)
