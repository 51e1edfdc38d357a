WITH known AS (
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
), described AS (
SELECT * REPLACE (CASE WHEN AGE < 100 THEN AGE END AS AGE, CASE GENDER WHEN 'M' THEN 0 ELSE 1 END AS GENDER),
       CASE WHEN DATE < DATE '2022-08-01' THEN 'train' ELSE 'test' END AS SPLIT
FROM known WHERE LABEL IS NOT NULL
), train AS (SELECT * FROM described WHERE SPLIT = 'train')
SELECT ID, DATE, SPLIT, LABEL,
       CASE SPLIT WHEN 'train' THEN (SELECT count(*) / count(DISTINCT LABEL) FROM train)
                                    / (SELECT count(*) FROM train t WHERE t.LABEL = d.LABEL) ELSE 1.0 END::DOUBLE AS WEIGHT,
       GENDER,
       coalesce(AGE, (SELECT median(AGE) FROM train), 0)::DOUBLE AS AGE,
       coalesce(INCOME, (SELECT median(INCOME) FROM train), 0)::DOUBLE AS INCOME,
       coalesce(AMOUNT, (SELECT median(AMOUNT) FROM train), 0)::DOUBLE AS AMOUNT,
       coalesce(PRIOR_OFFERS, (SELECT median(PRIOR_OFFERS) FROM train), 0)::DOUBLE AS PRIOR_OFFERS,
       coalesce(PRIOR_TAKEUPS, (SELECT median(PRIOR_TAKEUPS) FROM train), 0)::DOUBLE AS PRIOR_TAKEUPS,
       coalesce(DAYS_SINCE_PRIOR_OFFER, (SELECT median(DAYS_SINCE_PRIOR_OFFER) FROM train), 0)::DOUBLE AS DAYS_SINCE_PRIOR_OFFER,
       coalesce(SPEND_7D, (SELECT median(SPEND_7D) FROM train), 0)::DOUBLE AS SPEND_7D,
       coalesce(INCOME_30D, (SELECT median(INCOME_30D) FROM train), 0)::DOUBLE AS INCOME_30D,
       coalesce(AVG_AMOUNT_90D, (SELECT median(AVG_AMOUNT_90D) FROM train), 0)::DOUBLE AS AVG_AMOUNT_90D,
       coalesce(LAST_BALANCE, (SELECT median(LAST_BALANCE) FROM train), 0)::DOUBLE AS LAST_BALANCE
FROM described d
