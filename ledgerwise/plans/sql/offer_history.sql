WITH totals AS (
    SELECT ID,
           count(*) FILTER (WHERE OUTCOME = 'Declined') AS DECLINED_OUTCOME,
           count(*) FILTER (WHERE OUTCOME = 'TakeUp') AS SUCCESS_OUTCOME
    FROM loan_offers GROUP BY ID),
ordered AS (
    SELECT *, date_diff('day', lag(DATE) OVER (PARTITION BY ID ORDER BY DATE, OUTCOME NULLS FIRST,
                                                AMOUNT NULLS FIRST), DATE) AS gap
    FROM loan_offers)
SELECT o.ID, o.DATE, o.OUTCOME, o.AMOUNT, t.DECLINED_OUTCOME, t.SUCCESS_OUTCOME,
       CAST(o.gap AS INTEGER) AS INTER_OFFER_TIME_DAYS
FROM ordered o JOIN totals t USING (ID)
