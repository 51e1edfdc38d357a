WITH missing AS (SELECT ID FROM bank_customers WHERE INCOME IS NULL),
credits AS (SELECT t.* FROM bank_transactions t WHERE t.AMOUNT > 0 AND t.ID IN (SELECT ID FROM missing)),
counts AS (SELECT ID, AMOUNT, count(*) AS c FROM credits GROUP BY ID, AMOUNT),
stats AS (
    SELECT ID, sum(c) AS total_credits, count(*) AS distinct_count, max(AMOUNT) AS max_credit,
           arg_max(AMOUNT, c * 1e12 - AMOUNT) AS mode_credit,
           arg_max(AMOUNT, c * 1e12 + AMOUNT) AS mode_amount,
           max(c) AS mode_count
    FROM counts GROUP BY ID),
med AS (SELECT ID, quantile_cont(AMOUNT, 0.5) AS median_credit, avg(AMOUNT) AS mean_credit
        FROM credits GROUP BY ID)
SELECT s.ID, d.median_credit AS INCOME
FROM stats s JOIN med d USING (ID) WHERE s.max_credit = s.mode_credit
