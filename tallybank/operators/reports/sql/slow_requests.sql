SELECT request_id,
       request_type,
       last_name || ' ' || first_name AS employee_name,
       date_diff('day', date_requested, date_resolved)::INTEGER AS time_to_resolve
FROM service_requests
JOIN employees USING (employee_id)
WHERE request_status = 'Closed' AND time_to_resolve > 20
