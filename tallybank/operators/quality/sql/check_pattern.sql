WITH cells (table_name, column_name, row_id, value, prefix) AS (
    SELECT 'customers', 'phone_number', customer_id, phone_number, '+380-' FROM customers
    UNION ALL SELECT 'employees', 'phone_number', employee_id, phone_number, '+380-' FROM employees
    UNION ALL SELECT 'accounts', 'account_number', account_id, account_number, 'UA' FROM accounts
)
SELECT table_name, column_name, row_id, value FROM cells WHERE NOT starts_with(value, prefix)
