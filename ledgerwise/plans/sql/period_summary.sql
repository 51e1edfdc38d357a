WITH j AS (
    SELECT coalesce(t.ID, c.ID) AS ID, t.DATE, t.AMOUNT, t.BALANCE, t.__index_level_0__,
           c.GENDER, c.AGE, c.INCOME, strftime(t.DATE, '%m') AS MONTH
    FROM bank_transactions t FULL OUTER JOIN bank_customers c ON t.ID = c.ID)
SELECT ID, MONTH, GENDER, AGE, INCOME,
       arg_max_null(BALANCE, __index_level_0__) AS END_BALANCE,
       count(*) FILTER (WHERE AMOUNT < 0) AS TRANS_COUNT,
       count(*) FILTER (WHERE AMOUNT > 0) AS INCOME_COUNT,
       avg(AMOUNT) FILTER (WHERE AMOUNT < 0) AS AVG_TRANS_AMOUNT,
       sum(AMOUNT) FILTER (WHERE AMOUNT > 0) AS TOTAL_INCOME,
       sum(AMOUNT) FILTER (WHERE AMOUNT < 0) AS TOTAL_EXPENSES,
       avg(day(DATE)) FILTER (WHERE AMOUNT = INCOME) AS INCOME_DAY,
       count(*) FILTER (WHERE AMOUNT < 0 AND BALANCE < 0) AS OVERDRAFT_SPENT,
       sum(AMOUNT) FILTER (WHERE AMOUNT < 0 AND BALANCE < 0) AS OVERDRAFT_AMOUNT
FROM j
GROUP BY ID, MONTH, GENDER, AGE, INCOME
