SELECT DISTINCT branch_id, branch_name, last_name || ' ' || first_name AS specialist_name
FROM employees
JOIN branches USING (branch_id)
WHERE speciality = 'Card Services Specialist'
