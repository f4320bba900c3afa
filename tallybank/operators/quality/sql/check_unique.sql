WITH cells (table_name, column_name, row_id, value) AS (
    SELECT 'customers', 'phone_number', customer_id, phone_number FROM customers
    UNION ALL SELECT 'customers', 'identification_code_number', customer_id, identification_code_number FROM customers
    UNION ALL SELECT 'customers', 'passport_number', customer_id, passport_number FROM customers
    UNION ALL SELECT 'employees', 'phone_number', employee_id, phone_number FROM employees
    UNION ALL SELECT 'accounts', 'account_number', account_id, account_number FROM accounts
    UNION ALL SELECT 'bank_cards', 'card_number', card_id, card_number FROM bank_cards
)
SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS occurrences
FROM cells
QUALIFY occurrences > 1
