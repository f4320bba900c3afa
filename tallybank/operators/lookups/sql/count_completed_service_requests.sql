SELECT q.*, count(request_id) AS completed_count
FROM (SELECT DISTINCT seq, employee_id, date_from FROM bank_commands WHERE kind = 'ask_completed') q
LEFT JOIN service_requests r
    ON r.employee_id = q.employee_id AND request_status = 'Closed' AND date_resolved >= date_from
GROUP BY ALL
