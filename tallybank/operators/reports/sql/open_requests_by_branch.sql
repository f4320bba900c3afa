SELECT request_id, request_type, date_requested, branch_name
FROM service_requests
JOIN branches USING (branch_id)
WHERE request_status = 'Open'
