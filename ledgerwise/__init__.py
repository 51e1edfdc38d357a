"""ledgerwise: customer feature engineering for retail-bank tables on Apache Spark.

The library turns three raw tables (customers, loan offers and account
transactions) into one model-ready feature row per customer.  Every step is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans, prunes and pushes down the work; nothing row-sized is
collected to the driver.

Sub-packages
------------
``sources``    declared schemas, table and folder readers and writers.
``functions``  reusable column expressions (outcome flags, safe ratios, p-values).
``operators``  the data work: profiling, cleaning, offer and transaction
               features, rolling series, statistics, selection, bias checks.
``plans``      end-to-end jobs and ready-made reports over a folder of tables.
``streaming``  incremental versions of the offer and monthly activity features.
"""

from ledgerwise.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
