SELECT ID, GENDER, AGE, INCOME FROM bank_customers WHERE AGE >= 100
