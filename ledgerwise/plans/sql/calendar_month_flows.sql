SELECT ID, CAST(date_trunc('month', DATE) AS DATE) AS MONTH_START,
       count(*) FILTER (WHERE AMOUNT < 0) AS TRANS_COUNT,
       count(*) FILTER (WHERE AMOUNT > 0) AS INCOME_COUNT,
       sum(AMOUNT) FILTER (WHERE AMOUNT < 0) AS TOTAL_EXPENSES,
       sum(AMOUNT) FILTER (WHERE AMOUNT > 0) AS TOTAL_INCOME,
       arg_max_null(BALANCE, __index_level_0__) AS END_BALANCE
FROM bank_transactions
GROUP BY ID, date_trunc('month', DATE)
