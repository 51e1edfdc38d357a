SELECT 'bank_transactions' AS table_name, min(DATE) AS min_date, max(DATE) AS max_date
FROM bank_transactions
UNION ALL
SELECT 'loan_offers', min(DATE), max(DATE) FROM loan_offers
