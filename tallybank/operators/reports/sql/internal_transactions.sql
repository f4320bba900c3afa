SELECT transaction_id, transaction_date, amount, type_name
FROM card_transactions
JOIN transaction_types USING (transaction_type_id)
WHERE is_internal
