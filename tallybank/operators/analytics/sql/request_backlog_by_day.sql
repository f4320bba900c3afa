WITH requests AS (
    SELECT branch_id, date_requested, CASE WHEN request_status = 'Closed' THEN date_resolved END AS resolved
    FROM service_requests
    WHERE request_status = 'Open' OR (request_status = 'Closed' AND date_resolved >= date_requested)
), calendar AS (
    SELECT branch_id, DATE '2023-01-01' + unnest(range(365))::INTEGER AS report_date FROM branches
), states AS (
    SELECT *, date_requested <= report_date AND (resolved IS NULL OR resolved > report_date) AS waiting
    FROM calendar
    LEFT JOIN requests USING (branch_id)
)
SELECT branch_id,
       report_date,
       count(*) FILTER (date_requested = report_date) AS opened_count,
       count(*) FILTER (resolved = report_date) AS resolved_count,
       count(*) FILTER (waiting) AS backlog_count,
       count(*) FILTER (waiting AND report_date - date_requested > 20) AS overdue_count
FROM states
GROUP BY ALL
