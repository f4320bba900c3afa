WITH decided AS (
    SELECT DISTINCT
           seq,
           request_id,
           c.employee_id,
           r.employee_id AS stored_assignee,
           CASE
               WHEN request_status IS DISTINCT FROM 'Open' THEN 'request_not_open'
               WHEN e.branch_id IS DISTINCT FROM r.branch_id THEN 'wrong_branch'
           END AS reason
    FROM bank_commands c
    LEFT JOIN service_requests r USING (request_id)
    LEFT JOIN employees e ON e.employee_id = c.employee_id
    WHERE kind = 'assign_request'
)
SELECT seq,
       request_id,
       reason IS NULL AS accepted,
       reason,
       coalesce(
           last_value(if(reason IS NULL, employee_id, NULL) IGNORE NULLS) OVER so_far, stored_assignee
       ) AS assignee_after
FROM decided
WINDOW so_far AS (PARTITION BY request_id ORDER BY seq)
