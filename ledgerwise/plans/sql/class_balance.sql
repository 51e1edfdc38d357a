WITH ids AS (
    SELECT ID FROM bank_customers UNION SELECT ID FROM bank_transactions
    UNION SELECT ID FROM loan_offers),
acc AS (SELECT DISTINCT ID FROM loan_offers WHERE OUTCOME = 'TakeUp'),
lab AS (SELECT CASE WHEN acc.ID IS NULL THEN 0 ELSE 1 END AS LABEL
        FROM ids LEFT JOIN acc ON ids.ID IS NOT DISTINCT FROM acc.ID)
SELECT LABEL, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM lab GROUP BY LABEL
