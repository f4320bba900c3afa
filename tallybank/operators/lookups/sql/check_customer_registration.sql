WITH answers AS (
    SELECT seq, document_number, min(c.customer_id) AS customer_id
    FROM bank_commands
    LEFT JOIN customers c ON document_number IN (identification_code_number, passport_number)
    WHERE kind = 'ask_document'
    GROUP BY ALL
)
SELECT seq,
       document_number,
       customer_id IS NOT NULL AS found,
       customer_id,
       first_name || ' ' || last_name AS full_name
FROM answers
LEFT JOIN customers USING (customer_id)
