SELECT 'second_card' AS rule, 'bank_cards' AS table_name, card_id AS row_id
FROM bank_cards
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY card_id) > 1
UNION ALL
SELECT 'validity_mismatch', 'bank_cards', card_id
FROM bank_cards
JOIN accounts USING (account_id)
WHERE (account_status = 'Open' AND validity IS NOT TRUE)
   OR (account_status IN ('Closed', 'Frozen') AND validity IS NOT FALSE)
UNION ALL
SELECT 'negative_balance', 'accounts', account_id FROM accounts WHERE balance < 0
UNION ALL
SELECT 'incomplete_closure', 'service_requests', request_id
FROM service_requests
WHERE request_status = 'Closed' AND (employee_id IS NULL OR date_resolved IS NULL)
UNION ALL
SELECT 'wrong_branch', 'service_requests', request_id
FROM service_requests
JOIN employees USING (employee_id)
WHERE employees.branch_id <> service_requests.branch_id
