WITH tops AS (SELECT GENDER, max(INCOME) AS top FROM bank_customers GROUP BY GENDER)
SELECT c.ID, c.GENDER, c.INCOME,
       CASE WHEN t.top <> 0 THEN CAST(trunc(c.INCOME / (t.top / 30)) AS INTEGER) END AS BRACKET
FROM bank_customers c LEFT JOIN tops t ON c.GENDER IS NOT DISTINCT FROM t.GENDER
