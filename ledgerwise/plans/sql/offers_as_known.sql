SELECT o.ID, o.DATE, o.OUTCOME, o.AMOUNT, c.GENDER, c.AGE, c.INCOME,
       (SELECT count(*) FROM loan_offers p WHERE p.ID = o.ID AND p.DATE < o.DATE) AS PRIOR_OFFERS,
       (SELECT count(*) FROM loan_offers p WHERE p.ID = o.ID AND p.DATE < o.DATE AND p.OUTCOME = 'TakeUp') AS PRIOR_TAKEUPS,
       (SELECT date_diff('day', max(p.DATE), o.DATE) FROM loan_offers p WHERE p.ID = o.ID AND p.DATE < o.DATE)
           AS DAYS_SINCE_PRIOR_OFFER,
       coalesce((SELECT sum(t.AMOUNT) FROM bank_transactions t
                 WHERE t.ID = o.ID AND t.AMOUNT < 0 AND t.DATE BETWEEN o.DATE - 7 AND o.DATE - 1), 0) AS SPEND_7D,
       coalesce((SELECT sum(t.AMOUNT) FROM bank_transactions t
                 WHERE t.ID = o.ID AND t.AMOUNT > 0 AND t.DATE BETWEEN o.DATE - 30 AND o.DATE - 1), 0) AS INCOME_30D,
       (SELECT avg(t.AMOUNT) FROM bank_transactions t
        WHERE t.ID = o.ID AND t.DATE BETWEEN o.DATE - 90 AND o.DATE - 1) AS AVG_AMOUNT_90D,
       (SELECT arg_max(t.BALANCE, (t.DATE, t.__index_level_0__)) FROM bank_transactions t
        WHERE t.ID = o.ID AND t.DATE < o.DATE AND t.BALANCE IS NOT NULL) AS LAST_BALANCE,
       CASE o.OUTCOME WHEN 'TakeUp' THEN 1 WHEN 'Declined' THEN 0 END AS LABEL
FROM loan_offers o LEFT JOIN bank_customers c ON c.ID = o.ID
