SELECT AGE, count(*) AS n
FROM bank_customers
WHERE INCOME >= 3000 AND INCOME < 4000 AND AGE IS DISTINCT FROM 2147483647
GROUP BY AGE
