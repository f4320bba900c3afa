WITH totals AS (
    SELECT currency, (sum(balance) * 100)::HUGEINT AS cents, count(*) AS n, max(balance) AS max_balance
    FROM accounts
    GROUP BY ALL
)
SELECT currency,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_balance,
       max_balance
FROM totals
