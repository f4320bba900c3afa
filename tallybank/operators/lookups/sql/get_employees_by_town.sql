SELECT seq, town_name, employee_id, last_name, first_name, employee_email, speciality, branch_name
FROM (SELECT DISTINCT seq, town_name FROM bank_commands WHERE kind = 'ask_town')
JOIN cities ON city_name = town_name
JOIN branches USING (city_id)
JOIN employees USING (branch_id)
