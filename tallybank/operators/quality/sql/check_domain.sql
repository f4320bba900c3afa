-- Each list holds the values that its column may take, spelt as they are stored.
SELECT 'cities' AS table_name, 'region' AS column_name, city_id AS row_id, region AS value
FROM cities
WHERE region NOT IN (
    'Vinnytska', 'Volynska', 'Dnipropetrovska', 'Donetska', 'Zhytomyrska', 'Zakarpatska',
    'Zaporizka', 'Ivano-Frankivska', 'Kyivska', 'Kirovohradska', 'Luhanska', 'Lvivska',
    'Mykolaivska', 'Odeska', 'Poltavska', 'Rivnenska', 'Sumska', 'Ternopilska',
    'Kharkivska', 'Khersonska', 'Khmelnytska', 'Cherkaska', 'Chernihivska', 'Chernivetska'
)
UNION ALL
SELECT 'employees', 'speciality', employee_id, speciality
FROM employees
WHERE speciality NOT IN (
    'Customer Consultant', 'Branch Manager', 'Finansial Consultant', 'Customer Relationship Manager',
    'Card Services Specialist', 'Internet Banking Specialist', 'General Analyst'
)
UNION ALL
SELECT 'accounts', 'account_status', account_id, account_status
FROM accounts
WHERE account_status NOT IN ('Open', 'Closed', 'Frozen')
UNION ALL
SELECT 'accounts', 'currency', account_id, currency
FROM accounts
WHERE currency NOT IN ('UAH', 'USD', 'EUR')
UNION ALL
SELECT 'bank_cards', 'card_type', card_id, card_type
FROM bank_cards
WHERE card_type NOT IN ('Visa', 'Mastercard')
UNION ALL
SELECT 'service_requests', 'request_type', request_id, request_type
FROM service_requests
WHERE request_type NOT IN (
    'Account Inquiry', 'Account Opening', 'Account Closure', 'Card Opening', 'Card Inquiry',
    'Card Replacement', 'Address Change', 'Document Change', 'Account Freeze/Unfreeze',
    'Card Freeze/Unfreeze', 'Change of Contact Information', 'Financial Advice',
    'Personal meeting request'
)
UNION ALL
SELECT 'service_requests', 'request_status', request_id, request_status
FROM service_requests
WHERE request_status NOT IN ('Open', 'Closed')
