SELECT seq, card_id, balance
FROM (SELECT DISTINCT seq, card_id FROM bank_commands WHERE kind = 'ask_balance')
JOIN bank_cards USING (card_id)
JOIN accounts USING (account_id)
