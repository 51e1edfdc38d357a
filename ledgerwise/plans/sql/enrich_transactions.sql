SELECT coalesce(t.ID, c.ID) AS ID, t.DATE, t.AMOUNT, t.BALANCE, t.__index_level_0__,
       c.GENDER, c.AGE, c.INCOME,
       strftime(t.DATE, '%m') AS MONTH, CAST(weekofyear(t.DATE) AS INTEGER) AS WEEK,
       strftime(t.DATE, '%d') AS DAY
FROM bank_transactions t FULL OUTER JOIN bank_customers c ON t.ID = c.ID
