SELECT last_name || ' ' || first_name AS customer_name, branch_name AS available_branch
FROM customers
JOIN branches USING (city_id)
