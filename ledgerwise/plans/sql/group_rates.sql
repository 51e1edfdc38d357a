WITH per AS (
    SELECT ID, count(*) AS offers, count(*) FILTER (WHERE OUTCOME = 'TakeUp') AS acc
    FROM loan_offers GROUP BY ID),
g AS (
    SELECT c.GENDER, count(*) AS customers, coalesce(sum(p.offers), 0) AS offers,
           count(*) FILTER (WHERE p.acc > 0) AS acceptors, coalesce(sum(p.acc), 0) AS acc_offers,
           count(*) FILTER (WHERE p.offers > 0) AS offered
    FROM bank_customers c LEFT JOIN per p USING (ID) GROUP BY c.GENDER)
SELECT GENDER, customers, customers / sum(customers) OVER () AS customer_share,
       CAST(offers AS BIGINT) AS offers,
       CASE WHEN sum(offers) OVER () > 0 THEN offers / sum(offers) OVER () END AS offer_share,
       acceptors,
       CASE WHEN sum(acceptors) OVER () > 0 THEN acceptors / sum(acceptors) OVER () END AS acceptor_share,
       CASE WHEN offers > 0 THEN acc_offers / offers END AS offer_acceptance,
       CASE WHEN offered > 0 THEN acceptors / offered END AS customer_acceptance
FROM g
