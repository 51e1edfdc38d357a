WITH credits AS (
    SELECT t.ID, t.AMOUNT, count(*) AS n
    FROM bank_transactions t JOIN bank_customers c ON t.ID = c.ID
    WHERE c.INCOME IS NULL AND t.AMOUNT > 0
    GROUP BY t.ID, t.AMOUNT),
modes AS (
    SELECT ID, AMOUNT AS MODE_CREDIT FROM (
        SELECT *, row_number() OVER (PARTITION BY ID ORDER BY n DESC, AMOUNT) AS rk FROM credits)
    WHERE rk = 1)
SELECT c.ID, c.GENDER, c.AGE, coalesce(c.INCOME, m.MODE_CREDIT) AS INCOME
FROM bank_customers c LEFT JOIN modes m USING (ID)
