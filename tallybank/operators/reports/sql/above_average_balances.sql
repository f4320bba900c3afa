WITH large AS (
    SELECT * FROM accounts
    QUALIFY balance::DECIMAL(38, 2) * count(*) OVER () >= sum(balance) OVER ()
)
SELECT customer_id, first_name, last_name, account_number, balance
FROM large
JOIN customers USING (customer_id)
