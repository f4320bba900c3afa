WITH latest AS (
    SELECT account_id, arg_max(new_status, seq) AS new_status, arg_max(balance, seq) AS new_balance
    FROM bank_commands
    WHERE kind = 'update_account' AND coalesce(new_status, 'Open') IN ('Open', 'Closed', 'Frozen')
    GROUP BY ALL
), updated AS (
    SELECT account_id,
           coalesce(new_status, account_status) AS account_status,
           coalesce(new_balance, balance) AS balance,
           latest.account_id IS NOT NULL AS touched
    FROM accounts
    LEFT JOIN latest USING (account_id)
)
SELECT card_id,
       account_id,
       account_status,
       balance,
       if(touched AND account_status IN ('Open', 'Closed', 'Frozen'), account_status = 'Open', validity) AS validity
FROM bank_cards
LEFT JOIN updated USING (account_id)
