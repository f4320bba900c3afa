SELECT employees.employee_id, request_id, customer_id, request_type, date_requested
FROM employees
JOIN branches USING (branch_id)
JOIN service_requests USING (branch_id)
WHERE request_status = 'Open'
