WITH cohort AS (
    SELECT AGE FROM bank_customers
    WHERE INCOME >= 3000 AND INCOME < 4000 AND AGE IS NOT NULL AND AGE <> 2147483647),
counts AS (SELECT AGE, count(*) AS c FROM cohort GROUP BY AGE),
top AS (SELECT AGE, c FROM counts ORDER BY c DESC, AGE LIMIT 1)
SELECT (SELECT count(*) FROM cohort) AS n,
       (SELECT avg(AGE) FROM cohort) AS mean_age,
       (SELECT quantile_cont(AGE, 0.5) FROM cohort) AS median_age,
       (SELECT AGE FROM top) AS mode_age,
       (SELECT c FROM top) AS mode_count
