WITH questions AS (
    SELECT DISTINCT seq, card_id, date_from, date_to FROM bank_commands WHERE kind = 'ask_statement'
)
SELECT seq, card_transactions.*
FROM questions
JOIN card_transactions ON bank_card_id = card_id AND transaction_date BETWEEN date_from AND date_to
