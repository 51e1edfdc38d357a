SELECT ID, DATE, __index_level_0__, AMOUNT,
       lag(AMOUNT, 1) OVER w AS LAG_1D, lag(AMOUNT, 7) OVER w AS LAG_7D,
       lag(AMOUNT, 30) OVER w AS LAG_30D,
       BALANCE - lag(BALANCE, 1) OVER w AS ROLLING_BALANCE_CHANGE
FROM bank_transactions
WINDOW w AS (PARTITION BY ID ORDER BY DATE, __index_level_0__)
