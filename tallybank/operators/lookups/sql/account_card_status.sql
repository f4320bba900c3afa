SELECT seq, account_id, card_id, account_status, validity AS associated_card_validity
FROM (SELECT DISTINCT seq, account_id FROM bank_commands WHERE kind = 'ask_card_status')
JOIN accounts USING (account_id)
JOIN bank_cards USING (account_id)
