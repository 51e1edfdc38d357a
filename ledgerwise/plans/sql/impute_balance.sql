WITH w AS (
    SELECT *, count(BALANCE) OVER (PARTITION BY ID ORDER BY __index_level_0__
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g,
           row_number() OVER (PARTITION BY ID ORDER BY __index_level_0__) AS rn
    FROM bank_transactions),
x AS (
    SELECT *,
        last_value(BALANCE IGNORE NULLS) OVER (PARTITION BY ID ORDER BY rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lb,
        sum(AMOUNT) OVER (PARTITION BY ID, g ORDER BY rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs,
        first_value(AMOUNT) OVER (PARTITION BY ID, g ORDER BY rn) AS fa,
        first_value(BALANCE IGNORE NULLS) OVER (PARTITION BY ID ORDER BY rn
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb,
        sum(AMOUNT) OVER (PARTITION BY ID, g ORDER BY rn
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS sa
    FROM w)
SELECT ID, DATE, AMOUNT,
       CASE WHEN BALANCE IS NOT NULL THEN BALANCE
            WHEN lb IS NOT NULL THEN lb + cs - fa
            ELSE nb - sa END AS BALANCE,
       __index_level_0__
FROM x
