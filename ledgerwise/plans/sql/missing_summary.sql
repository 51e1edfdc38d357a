WITH m AS (
    SELECT 'bank_customers' AS table_name, count(*) AS n,
           count(*) FILTER (WHERE ID IS NULL) AS m_ID, count(*) FILTER (WHERE GENDER IS NULL) AS m_GENDER,
           count(*) FILTER (WHERE AGE IS NULL) AS m_AGE,
           count(*) FILTER (WHERE INCOME IS NULL OR isnan(INCOME)) AS m_INCOME
    FROM bank_customers),
t AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE ID IS NULL) AS m_ID,
           count(*) FILTER (WHERE DATE IS NULL) AS m_DATE,
           count(*) FILTER (WHERE AMOUNT IS NULL OR isnan(AMOUNT)) AS m_AMOUNT,
           count(*) FILTER (WHERE BALANCE IS NULL OR isnan(BALANCE)) AS m_BALANCE,
           count(*) FILTER (WHERE __index_level_0__ IS NULL) AS m_IDX
    FROM bank_transactions),
o AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE ID IS NULL) AS m_ID,
           count(*) FILTER (WHERE DATE IS NULL) AS m_DATE,
           count(*) FILTER (WHERE OUTCOME IS NULL) AS m_OUTCOME,
           count(*) FILTER (WHERE AMOUNT IS NULL OR isnan(AMOUNT)) AS m_AMOUNT
    FROM loan_offers),
rows_ AS (
    SELECT 'bank_customers' AS table_name, 'ID' AS column_name, m_ID AS missing, n FROM m
    UNION ALL SELECT 'bank_customers', 'GENDER', m_GENDER, n FROM m
    UNION ALL SELECT 'bank_customers', 'AGE', m_AGE, n FROM m
    UNION ALL SELECT 'bank_customers', 'INCOME', m_INCOME, n FROM m
    UNION ALL SELECT 'bank_transactions', 'ID', m_ID, n FROM t
    UNION ALL SELECT 'bank_transactions', 'DATE', m_DATE, n FROM t
    UNION ALL SELECT 'bank_transactions', 'AMOUNT', m_AMOUNT, n FROM t
    UNION ALL SELECT 'bank_transactions', 'BALANCE', m_BALANCE, n FROM t
    UNION ALL SELECT 'bank_transactions', '__index_level_0__', m_IDX, n FROM t
    UNION ALL SELECT 'loan_offers', 'ID', m_ID, n FROM o
    UNION ALL SELECT 'loan_offers', 'DATE', m_DATE, n FROM o
    UNION ALL SELECT 'loan_offers', 'OUTCOME', m_OUTCOME, n FROM o
    UNION ALL SELECT 'loan_offers', 'AMOUNT', m_AMOUNT, n FROM o)
SELECT table_name, column_name, missing,
       CASE WHEN n > 0 THEN 100.0 * missing / n ELSE 0 END AS missing_pct
FROM rows_
ORDER BY missing_pct DESC, table_name, column_name
