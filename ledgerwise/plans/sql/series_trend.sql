WITH rolling AS (
SELECT ID, DATE, __index_level_0__, AMOUNT,
       avg(AMOUNT) OVER w7 AS ROLLING_AVG_7D, avg(AMOUNT) OVER w30 AS ROLLING_AVG_30D,
       avg(AMOUNT) OVER w90 AS ROLLING_AVG_90D,
       stddev_samp(AMOUNT) OVER w7 AS ROLLING_STD_7D, stddev_samp(AMOUNT) OVER w30 AS ROLLING_STD_30D,
       coalesce(sum(AMOUNT) FILTER (WHERE AMOUNT < 0) OVER w7, 0) AS ROLLING_SPEND_7D,
       coalesce(sum(AMOUNT) FILTER (WHERE AMOUNT > 0) OVER w30, 0) AS ROLLING_INCOME_30D,
       CASE WHEN coalesce(sum(AMOUNT) FILTER (WHERE AMOUNT > 0) OVER w30, 0) <> 0
            THEN coalesce(sum(AMOUNT) FILTER (WHERE AMOUNT < 0) OVER w7, 0)
                 / sum(AMOUNT) FILTER (WHERE AMOUNT > 0) OVER w30 END AS ROLLING_SPEND_INCOME_RATIO
FROM bank_transactions
WINDOW w7 AS (PARTITION BY ID ORDER BY DATE RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ID ORDER BY DATE RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY ID ORDER BY DATE RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW)
),
daily AS (SELECT DISTINCT ID, DATE, ROLLING_AVG_7D, ROLLING_AVG_30D, ROLLING_AVG_90D, ROLLING_STD_7D, ROLLING_STD_30D, ROLLING_SPEND_7D, ROLLING_INCOME_30D, ROLLING_SPEND_INCOME_RATIO FROM rolling),
lags AS (
SELECT ID, DATE, __index_level_0__, AMOUNT,
       lag(AMOUNT, 1) OVER w AS LAG_1D, lag(AMOUNT, 7) OVER w AS LAG_7D,
       lag(AMOUNT, 30) OVER w AS LAG_30D,
       BALANCE - lag(BALANCE, 1) OVER w AS ROLLING_BALANCE_CHANGE,
       row_number() OVER w AS pos
FROM bank_transactions
WINDOW w AS (PARTITION BY ID ORDER BY DATE, __index_level_0__)
),
series AS (
    SELECT l.ID, l.pos,
           ROLLING_AVG_7D, ROLLING_AVG_30D, ROLLING_AVG_90D, ROLLING_STD_7D, ROLLING_STD_30D, ROLLING_SPEND_7D, ROLLING_INCOME_30D, LAG_1D, LAG_7D, LAG_30D, ROLLING_SPEND_INCOME_RATIO, ROLLING_BALANCE_CHANGE
    FROM lags l LEFT JOIN daily d ON l.ID = d.ID AND l.DATE = d.DATE),
fl AS (
SELECT ID, 'ROLLING_AVG_7D' AS series,
       arg_min(ROLLING_AVG_7D, pos) FILTER (WHERE ROLLING_AVG_7D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_AVG_7D, pos) FILTER (WHERE ROLLING_AVG_7D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_AVG_30D' AS series,
       arg_min(ROLLING_AVG_30D, pos) FILTER (WHERE ROLLING_AVG_30D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_AVG_30D, pos) FILTER (WHERE ROLLING_AVG_30D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_AVG_90D' AS series,
       arg_min(ROLLING_AVG_90D, pos) FILTER (WHERE ROLLING_AVG_90D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_AVG_90D, pos) FILTER (WHERE ROLLING_AVG_90D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_STD_7D' AS series,
       arg_min(ROLLING_STD_7D, pos) FILTER (WHERE ROLLING_STD_7D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_STD_7D, pos) FILTER (WHERE ROLLING_STD_7D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_STD_30D' AS series,
       arg_min(ROLLING_STD_30D, pos) FILTER (WHERE ROLLING_STD_30D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_STD_30D, pos) FILTER (WHERE ROLLING_STD_30D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_SPEND_7D' AS series,
       arg_min(ROLLING_SPEND_7D, pos) FILTER (WHERE ROLLING_SPEND_7D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_SPEND_7D, pos) FILTER (WHERE ROLLING_SPEND_7D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_INCOME_30D' AS series,
       arg_min(ROLLING_INCOME_30D, pos) FILTER (WHERE ROLLING_INCOME_30D IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_INCOME_30D, pos) FILTER (WHERE ROLLING_INCOME_30D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'LAG_1D' AS series,
       arg_min(LAG_1D, pos) FILTER (WHERE LAG_1D IS NOT NULL) AS FIRST_VALUE,
       arg_max(LAG_1D, pos) FILTER (WHERE LAG_1D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'LAG_7D' AS series,
       arg_min(LAG_7D, pos) FILTER (WHERE LAG_7D IS NOT NULL) AS FIRST_VALUE,
       arg_max(LAG_7D, pos) FILTER (WHERE LAG_7D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'LAG_30D' AS series,
       arg_min(LAG_30D, pos) FILTER (WHERE LAG_30D IS NOT NULL) AS FIRST_VALUE,
       arg_max(LAG_30D, pos) FILTER (WHERE LAG_30D IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_SPEND_INCOME_RATIO' AS series,
       arg_min(ROLLING_SPEND_INCOME_RATIO, pos) FILTER (WHERE ROLLING_SPEND_INCOME_RATIO IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_SPEND_INCOME_RATIO, pos) FILTER (WHERE ROLLING_SPEND_INCOME_RATIO IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID
UNION ALL
SELECT ID, 'ROLLING_BALANCE_CHANGE' AS series,
       arg_min(ROLLING_BALANCE_CHANGE, pos) FILTER (WHERE ROLLING_BALANCE_CHANGE IS NOT NULL) AS FIRST_VALUE,
       arg_max(ROLLING_BALANCE_CHANGE, pos) FILTER (WHERE ROLLING_BALANCE_CHANGE IS NOT NULL) AS LAST_VALUE
FROM series GROUP BY ID)
SELECT ID, series, FIRST_VALUE, LAST_VALUE, LAST_VALUE - FIRST_VALUE AS TREND FROM fl
