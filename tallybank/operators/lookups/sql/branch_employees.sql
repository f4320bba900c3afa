SELECT seq, employees.*
FROM (SELECT DISTINCT seq, branch_id FROM bank_commands WHERE kind = 'ask_staff')
JOIN employees USING (branch_id)
