SELECT ID,
       count(*) AS TOTAL_OFFERS,
       CASE WHEN count(*) > 1 THEN date_diff('day', min(DATE), max(DATE)) / (count(*) - 1) END
           AS AVG_INTER_OFFER_TIME_DAYS,
       count(*) FILTER (WHERE OUTCOME = 'Declined') AS DECLINED_OUTCOMES,
       count(*) FILTER (WHERE OUTCOME = 'TakeUp') AS SUCCESS_OUTCOME,
       avg(AMOUNT) AS AVG_AMOUNT_OFFERED,
       CAST(date_diff('day', max(DATE), DATE '2022-08-30') AS INTEGER) AS DAYS_SINCE_LAST_OFFER,
       CAST(count(*) FILTER (WHERE OUTCOME = 'TakeUp') > 0 AS INTEGER) AS LABEL
FROM loan_offers
GROUP BY ID
