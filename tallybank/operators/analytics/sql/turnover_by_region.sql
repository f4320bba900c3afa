SELECT CASE grouping(region, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'bank' END AS area_level,
       year(transaction_date)::INTEGER AS transaction_year,
       currency,
       region,
       city_id,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS turnover
FROM card_transactions
JOIN bank_cards ON card_id = bank_card_id
JOIN accounts USING (account_id)
JOIN customers USING (customer_id)
JOIN cities USING (city_id)
GROUP BY transaction_year, currency, ROLLUP (region, city_id)
