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
