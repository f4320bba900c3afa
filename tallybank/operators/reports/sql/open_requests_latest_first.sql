SELECT * FROM service_requests WHERE request_status = 'Open'
