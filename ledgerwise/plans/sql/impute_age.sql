WITH tops AS (SELECT GENDER, max(INCOME) AS top FROM bank_customers GROUP BY GENDER),
b AS (
    SELECT c.*, CASE WHEN t.top <> 0 THEN CAST(trunc(c.INCOME / (t.top / 30)) AS INTEGER) END AS BRACKET
    FROM bank_customers c LEFT JOIN tops t ON c.GENDER IS NOT DISTINCT FROM t.GENDER),
donors AS (
    SELECT GENDER, BRACKET, quantile_cont(AGE, 0.5) AS med FROM b
    WHERE AGE < 100 AND GENDER IS NOT NULL AND BRACKET IS NOT NULL GROUP BY GENDER, BRACKET)
SELECT b.ID, b.GENDER,
       CASE WHEN b.AGE >= 100 AND d.med IS NOT NULL THEN d.med ELSE CAST(b.AGE AS DOUBLE) END AS AGE,
       b.INCOME
FROM b LEFT JOIN donors d ON b.GENDER = d.GENDER AND b.BRACKET = d.BRACKET
