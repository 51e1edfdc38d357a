SELECT ID, CASE WHEN GENDER = 'M' THEN 0 WHEN GENDER = 'F' THEN 1 ELSE 1 END AS GENDER_CODE
FROM bank_customers
