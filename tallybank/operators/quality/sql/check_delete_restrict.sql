WITH links (child_table, column_name, child_id, parent_table, parent_id) AS (
    SELECT 'branches', 'city_id', branch_id, 'cities', city_id FROM branches
    UNION ALL SELECT 'employees', 'branch_id', employee_id, 'branches', branch_id FROM employees
    UNION ALL SELECT 'customers', 'city_id', customer_id, 'cities', city_id FROM customers
    UNION ALL SELECT 'accounts', 'customer_id', account_id, 'customers', customer_id FROM accounts
    UNION ALL SELECT 'bank_cards', 'account_id', card_id, 'accounts', account_id FROM bank_cards
    UNION ALL
    SELECT 'card_transactions', name, transaction_id, parent, id
    FROM card_transactions, (
        VALUES ('transaction_type_id', 'transaction_types', transaction_type_id),
               ('bank_card_id', 'bank_cards', bank_card_id),
               ('counterpart_id', 'transaction_counterparts', counterpart_id)
    ) AS keys (name, parent, id)
    UNION ALL
    SELECT 'service_requests', name, request_id, parent, id
    FROM service_requests, (
        VALUES ('customer_id', 'customers', customer_id),
               ('branch_id', 'branches', branch_id),
               ('employee_id', 'employees', employee_id)
    ) AS keys (name, parent, id)
    UNION ALL SELECT 'feedback', 'customer_id', feedback_id, 'customers', customer_id FROM feedback
    UNION ALL SELECT 'feedback', 'employee_id', feedback_id, 'employees', employee_id FROM feedback
), parents (parent_table, parent_id) AS (
    SELECT 'cities', city_id FROM cities
    UNION ALL SELECT 'branches', branch_id FROM branches
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'transaction_types', transaction_type_id FROM transaction_types
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'accounts', account_id FROM accounts
    UNION ALL SELECT 'bank_cards', card_id FROM bank_cards
    UNION ALL SELECT 'transaction_counterparts', counterpart_id FROM transaction_counterparts
)
SELECT parent_table AS table_name, parent_id AS row_id, child_table, count(*) AS child_count
FROM links
JOIN parents USING (parent_table, parent_id)
GROUP BY ALL
