WITH ledger AS (
    SELECT DISTINCT * FROM bank_transactions
), sums AS (
    SELECT ID, __index_level_0__, BALANCE,
           sum(CAST(coalesce(AMOUNT, 0) AS DECIMAL(30, 4))) OVER (PARTITION BY ID ORDER BY __index_level_0__) AS moved
    FROM ledger
), known AS (
    SELECT ID, BALANCE, moved, lag(BALANCE) OVER w AS last_balance, lag(moved) OVER w AS last_moved
    FROM sums WHERE BALANCE IS NOT NULL WINDOW w AS (PARTITION BY ID ORDER BY __index_level_0__)
), offer_sets AS (
    SELECT * , count(*) AS n FROM loan_offers GROUP BY ALL
)
SELECT 'bank_customers' AS table_name, 'implausible_age' AS fault, count(*) AS row_count, count(DISTINCT ID) AS distinct_ids
FROM bank_customers WHERE AGE >= 100
UNION ALL
SELECT 'bank_customers', 'misspelt', count(*), count(DISTINCT ID)
FROM bank_customers WHERE lower(trim(GENDER, e' \t\n\r')) IN ('m', 'f') AND GENDER NOT IN ('M', 'F')
UNION ALL
SELECT 'bank_transactions', 'copy', (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM ledger),
       (SELECT count(DISTINCT ID) FROM (SELECT ID FROM bank_transactions GROUP BY ID, DATE, AMOUNT, BALANCE, __index_level_0__ HAVING count(*) > 1))
UNION ALL
SELECT 'bank_transactions', 'unknown_customer', count(*), count(DISTINCT ID)
FROM bank_transactions WHERE ID NOT IN (SELECT ID FROM bank_customers)
UNION ALL
SELECT 'bank_transactions', 'balance_break', count(*), count(DISTINCT ID)
FROM known WHERE abs(BALANCE - last_balance - CAST(moved - last_moved AS DOUBLE)) > 0.005
UNION ALL
SELECT 'loan_offers', 'copy', CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(DISTINCT ID) FROM offer_sets WHERE n > 1
UNION ALL
SELECT 'loan_offers', 'unknown_customer', count(*), count(DISTINCT ID)
FROM loan_offers WHERE ID NOT IN (SELECT ID FROM bank_customers)
UNION ALL
SELECT 'loan_offers', 'misspelt', count(*), count(DISTINCT ID)
FROM loan_offers WHERE lower(trim(OUTCOME, e' \t\n\r')) IN ('takeup', 'declined') AND OUTCOME NOT IN ('TakeUp', 'Declined')
