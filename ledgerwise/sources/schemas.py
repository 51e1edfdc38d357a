"""Declared schemas of the three raw bank tables.

Column names are upper case, as the feature jobs expect them; the ledger
position column keeps the name it has in the delivered files.
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

CUSTOMERS_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("GENDER", StringType()),
    StructField("AGE", IntegerType()),
    StructField("INCOME", DoubleType()),
])

TRANSACTIONS_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("DATE", DateType()),
    StructField("AMOUNT", DoubleType()),
    StructField("BALANCE", DoubleType()),
    StructField("__index_level_0__", LongType()),
])

OFFERS_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("DATE", DateType()),
    StructField("OUTCOME", StringType()),
    StructField("AMOUNT", DoubleType()),
])

RAW_SCHEMAS = {
    "bank_customers": CUSTOMERS_SCHEMA,
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "loan_offers": OFFERS_SCHEMA,
}

# Name of the ledger-position column that orders one customer's movements.
LEDGER_ORDER = "__index_level_0__"
