WITH months AS (
    SELECT account_id,
           balance,
           date_trunc('month', transaction_date)::DATE AS month_start,
           count(*) AS transaction_count,
           coalesce(sum(amount) FILTER (is_positive IS TRUE), 0) AS credited,
           coalesce(sum(amount) FILTER (is_positive IS NOT TRUE), 0) AS debited
    FROM card_transactions
    JOIN bank_cards ON card_id = bank_card_id
    JOIN accounts USING (account_id)
    LEFT JOIN transaction_types USING (transaction_type_id)
    GROUP BY ALL
), closed AS (
    SELECT this.*, coalesce(sum(later.credited - later.debited), 0) AS later_net
    FROM months this
    LEFT JOIN months later ON later.account_id = this.account_id AND later.month_start > this.month_start
    GROUP BY ALL
)
SELECT account_id,
       month_start,
       transaction_count,
       credited,
       debited,
       balance - later_net - credited + debited AS opening_balance,
       balance - later_net AS closing_balance
FROM closed
