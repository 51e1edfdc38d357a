WITH incomes AS (
    SELECT count(*) AS n, min(INCOME) AS lo, max(INCOME) AS hi,
           quantile_cont(INCOME, 0.75) - quantile_cont(INCOME, 0.25) AS iqr
    FROM bank_customers WHERE GENDER = 'F' AND INCOME IS NOT NULL
), bins AS (
    SELECT lo, hi, CASE WHEN iqr > 0 AND hi > lo THEN ceil((hi - lo) / (2 * iqr / pow(n, 1.0 / 3))) ELSE ceil(log2(n) + 1) END AS bins
    FROM incomes
), placed AS (
    SELECT ID, INCOME, lo, hi, bins, least(floor((INCOME - lo) / ((hi - lo) / bins)), bins - 1) AS bin
    FROM bank_customers, bins WHERE AGE >= 100 AND INCOME IS NOT NULL
), brackets AS (
    SELECT ID,
           CASE WHEN INCOME BETWEEN lo AND hi THEN lo + bin * ((hi - lo) / bins) ELSE INCOME - 5000 END AS low,
           CASE WHEN INCOME NOT BETWEEN lo AND hi THEN INCOME + 5000 WHEN bin = bins - 1 THEN hi
                ELSE lo + (bin + 1) * ((hi - lo) / bins) END AS high
    FROM placed
), medians AS (
    SELECT b.ID, median(d.AGE) AS median
    FROM brackets b JOIN bank_customers d ON d.INCOME >= b.low AND d.INCOME < b.high
    WHERE d.AGE <> 2147483647 GROUP BY b.ID
)
SELECT c.ID, c.GENDER, coalesce(m.median, CAST(c.AGE AS DOUBLE)) AS AGE, c.INCOME
FROM bank_customers c LEFT JOIN medians m USING (ID)
