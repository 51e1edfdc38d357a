WITH customers AS (
    SELECT ID FROM bank_customers UNION SELECT ID FROM bank_transactions UNION SELECT ID FROM loan_offers)
SELECT 'raw' AS layer, 'bank_customers' AS table_name, count(*) AS row_count, count(DISTINCT ID) AS distinct_ids FROM bank_customers
UNION ALL SELECT 'raw', 'bank_transactions', count(*), count(DISTINCT ID) FROM bank_transactions
UNION ALL SELECT 'raw', 'loan_offers', count(*), count(DISTINCT ID) FROM loan_offers
UNION ALL SELECT 'intermediate', 'prep_customer', count(*), count(DISTINCT ID) FROM bank_customers
UNION ALL SELECT 'intermediate', 'prep_transactions', count(*), count(DISTINCT ID) FROM bank_transactions
UNION ALL SELECT 'primary', 'consolidated', count(*), count(*) FROM customers
UNION ALL SELECT 'feature', 'features', count(*), count(*) FROM customers
