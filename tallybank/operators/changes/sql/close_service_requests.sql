WITH decided AS (
    SELECT DISTINCT
           seq,
           request_id,
           CASE
               WHEN r.request_id IS NULL THEN 'request_not_found'
               WHEN new_status NOT IN ('Open', 'Closed') THEN 'constraint_violation'
               WHEN c.employee_id IS NOT NULL AND e.employee_id IS NULL THEN 'constraint_violation'
               WHEN new_status = 'Closed' AND (c.employee_id IS NULL OR value_date IS NULL) THEN 'incomplete_closure'
           END AS reason,
           if(new_status = 'Closed', value_date - date_requested, NULL)::INTEGER AS days
    FROM bank_commands c
    LEFT JOIN service_requests r USING (request_id)
    LEFT JOIN employees e ON e.employee_id = c.employee_id
    WHERE kind = 'update_request'
)
SELECT seq, request_id, reason IS NULL AS accepted, reason, if(reason IS NULL, days, NULL) AS duration_days
FROM decided
