SELECT 'bank_customers' AS table_name, count(*) AS row_count,
       count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS distinct_ids
FROM bank_customers
UNION ALL
SELECT 'bank_transactions', count(*), count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END)
FROM bank_transactions
UNION ALL
SELECT 'loan_offers', count(*), count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END)
FROM loan_offers
