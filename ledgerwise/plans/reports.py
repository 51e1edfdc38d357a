"""Ready-made reports over a folder holding the three raw bank tables.

Every function takes ``(spark, folder)``, reads ``bank_customers``,
``bank_transactions`` and ``loan_offers`` from the folder (checking their
declared schemas) and returns the report as a DataFrame.  Jobs that write
tables write them to the session's current catalog database; folders and
streaming results go under the session's warehouse directory, with the
progress of each stream beside its result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators import activity, assemble, bias, clean, faults, income, offers, profile, series, targeting
from ledgerwise.plans import jobs
from ledgerwise.sources.tables import BankTables, read_bank_tables, replace_table, write_table
from ledgerwise.streaming import features as streams


def _tables(spark: SparkSession, folder: str) -> BankTables:
    return read_bank_tables(spark, folder)


def _named(t: BankTables) -> dict[str, DataFrame]:
    return {"bank_customers": t.customers, "bank_transactions": t.transactions,
            "loan_offers": t.offers}


def _scratch(spark: SparkSession, kind: str, name: str, folder: str) -> str:
    """A location for ``name`` that is distinct per source folder."""
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/ledgerwise_{kind}/{name}-{tag}"


def _layers(name: str, folder: str) -> jobs.Layers:
    """Tables of one report and source folder, which no other report overwrites."""
    return jobs.Layers().prefixed(f"{name}_{hashlib.sha1(folder.encode()).hexdigest()[:12]}_")


# Transactions and periods -------------------------------------------------

def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return activity.enrich_transactions(t.transactions, t.customers)


def _periods(spark: SparkSession, folder: str, level: str) -> DataFrame:
    t = _tables(spark, folder)
    return activity.customer_periods(t.transactions, t.customers, level)


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _periods(spark, folder, "MONTH")


def period_summary_week(spark: SparkSession, folder: str) -> DataFrame:
    return _periods(spark, folder, "WEEK")


def period_summary_day(spark: SparkSession, folder: str) -> DataFrame:
    return _periods(spark, folder, "DAY")


def calendar_month_flows(spark: SparkSession, folder: str) -> DataFrame:
    return activity.calendar_month_flows(_tables(spark, folder).transactions)


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return activity.customer_transaction_summary(t.transactions, t.customers)


# Rolling and lag series ---------------------------------------------------

def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.rolling_features(_tables(spark, folder).transactions)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.lag_features(_tables(spark, folder).transactions)


def series_trend(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_trend(_tables(spark, folder).transactions)


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    stats = series.transaction_series_statistics(_tables(spark, folder).transactions)
    return series.series_summary_long(stats)


def variation_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    wide = series.series_features(_tables(spark, folder).transactions)
    return series.series_summary_long(wide).select("ID", "series", "CV")


def attach_series(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    summary = activity.customer_transaction_summary(t.transactions, t.customers)
    return assemble.attach_series(summary, series.series_features(t.transactions))


# Cleaning -----------------------------------------------------------------

def check_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of faulty raw rows; the rows themselves go to tables of one fault each, ``..._<table>_<fault>``."""
    t = _tables(spark, folder)
    prefix = _layers("check_raw_layer", folder).features.removesuffix("features")
    stored = {}
    for (table, fault), rows in faults.raw_faults(t.customers, t.transactions, t.offers).items():
        replace_table(rows, f"{prefix}{table}_{fault}")
        stored[table, fault] = spark.table(f"{prefix}{table}_{fault}")
    return faults.fault_counts(stored)


def impute_income(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return clean.impute_income(t.customers, t.transactions)


def income_brackets(spark: SparkSession, folder: str) -> DataFrame:
    return clean.income_brackets(_tables(spark, folder).customers).select(
        "ID", "GENDER", "INCOME", "BRACKET")


def impute_age(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_age(_tables(spark, folder).customers)


def impute_age_by_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_age_by_histogram(_tables(spark, folder).customers)


def age_imputation_compare(spark: SparkSession, folder: str) -> DataFrame:
    return clean.age_imputation_compare(_tables(spark, folder).customers)


def impute_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs balances, writes the prepared transactions table and its row count, and returns it."""
    layers = _layers("impute_balance", folder)
    jobs.write_counted({layers.prep_transactions: clean.impute_balance(_tables(spark, folder).transactions)}, layers)
    return spark.table(layers.prep_transactions)


def impute_balance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_balance(_tables(spark, folder).transactions, leading="ledger")


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.clean_job(spark, t.customers, t.transactions, _layers("clean_job", folder))


def export_prepared_folders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.export_prepared_folders(t.customers, t.transactions,
                                        _scratch(spark, "exports", "prepared", folder))


def load_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_raw_layer(spark, folder, _layers("load_raw_layer", folder))


# Offers, consolidation and encoding ---------------------------------------

def offer_history(spark: SparkSession, folder: str) -> DataFrame:
    return offers.offer_history(_tables(spark, folder).offers)


def offer_features(spark: SparkSession, folder: str) -> DataFrame:
    return offers.offer_features(_tables(spark, folder).offers)


def encode_gender(spark: SparkSession, folder: str) -> DataFrame:
    return assemble.encode_category(_tables(spark, folder).customers, "GENDER",
                                    out="GENDER_CODE").select("ID", "GENDER_CODE")


def consolidated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-column consolidated table from the prepared tables, written and returned."""
    t = _tables(spark, folder)
    prep_customers, prep_txns = jobs.prepare_stored(t.customers, t.transactions)
    layers = _layers("consolidated_table", folder)
    write_table(jobs.consolidated_table(prep_customers, prep_txns, t.offers),
                layers.consolidated, layers.fmt)
    return spark.table(layers.consolidated)


def notebook_consolidated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 128-column table: transaction summary (spending measured against
    observed credits), the 96 series features, then the offer features."""
    t = _tables(spark, folder)
    prep_customers, prep_txns = jobs.prepare_stored(t.customers, t.transactions)
    return jobs.consolidated_table(prep_customers, prep_txns, t.offers,
                                   spent_base="observed", with_series=True)


def feature_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    prep_customers, prep_txns = jobs.prepare_stored(t.customers, t.transactions)
    return jobs.feature_job(spark, prep_customers, prep_txns, t.offers,
                            layers=_layers("feature_job", folder))


def extended_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    prep_customers, prep_txns = jobs.prepare_stored(t.customers, t.transactions)
    return jobs.extended_feature_job(spark, prep_customers, prep_txns, t.offers,
                                     layers=_layers("extended_feature_job", folder))


def _candidates(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, list[str]]:
    """The stored consolidated table with gender as a number, and its features."""
    t = _tables(spark, folder)
    prep_customers, prep_txns = jobs.prepare_stored(t.customers, t.transactions)
    layers = _layers(name, folder)
    write_table(jobs.consolidated_table(prep_customers, prep_txns, t.offers),
                layers.consolidated, layers.fmt)
    encoded = assemble.encode_category(spark.table(layers.consolidated), "GENDER", default=1)
    return encoded, [c for c in encoded.columns if c not in jobs.NEVER_CANDIDATES]


def _selection_log(spark: SparkSession, folder: str, name: str) -> tuple[jobs.SelectionLog, list[str]]:
    encoded, cols = _candidates(spark, folder, name)
    log = jobs.SelectionLog()
    jobs.selection_rounds(encoded, cols, log=log)
    return log, cols


def selection_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The chained selection over the consolidated table: the step that removed
    each feature, or ``kept``."""
    log, cols = _selection_log(spark, folder, "selection_rounds")
    return spark.createDataFrame([(c, cols.index(c) + 1, step) for c, step in log.steps],
                                 "feature string, position int, step string")


def selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The evidence behind the chained selection: the pairs that each round found, transforms and constant features."""
    log, _ = _selection_log(spark, folder, "selection_report")
    return spark.createDataFrame(log.evidence, "step string, feature string, other_feature string, value double, transform string")


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """All layers from raw tables to features, and what their tables hold."""
    return jobs.run_all_layers(spark, folder, _layers("run_all_layers", folder))


def offers_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer with what was known of its customer before that day."""
    t = _tables(spark, folder)
    return offers.offers_as_known(t.offers, t.customers, t.transactions)


def modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Past offers as a stored table to learn from: filled gaps, balanced weights, later offers held out."""
    name = _layers("modelling_table", folder).features
    replace_table(targeting.modelling_table(offers_as_known(spark, folder)), name)
    return spark.table(name)


def customers_to_approach(spark: SparkSession, folder: str) -> DataFrame:
    """All customers by how likely they are to take an offer now; a second table, ``..._report``, tells how well that works."""
    t = _tables(spark, folder)
    name = _layers("customers_to_approach", folder).features
    replace_table(targeting.customers_to_approach(t.customers, t.transactions, t.offers), name)
    replace_table(targeting.targeting_report(spark.table(name), t.offers), f"{name}_report")
    return spark.table(name)


def uptake_fairness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ranking of customers treats genders alike."""
    t = _tables(spark, folder)
    scores = targeting.customers_to_approach(t.customers, t.transactions, t.offers)
    return targeting.uptake_fairness(scores, t.customers, t.offers)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each consolidated feature alone tells customers who accepted an offer from the others."""
    return targeting.feature_importance(*_candidates(spark, folder, "feature_importance"))


def targeting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many more offers past months would have seen taken, had customers been chosen by the ranking."""
    t = _tables(spark, folder)
    return targeting.targeting_backtest(t.customers, t.transactions, t.offers)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which features of offers have shifted since the model learned from them."""
    return targeting.feature_drift(offers_as_known(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return bias.class_balance(t.customers, t.transactions, t.offers)


def group_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return bias.group_rates(t.customers, t.offers)


def gender_t_test(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return bias.gender_t_test(t.customers, t.offers)


# Profiling ------------------------------------------------------------------

def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_counts(_named(_tables(spark, folder)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(_named(_tables(spark, folder)))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(_named(_tables(spark, folder)), approximate=True)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_summary(_named(_tables(spark, folder)))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profile.date_range({"bank_transactions": t.transactions, "loan_offers": t.offers})


def age_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.outlier_rows(_tables(spark, folder).customers)


def age_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(_tables(spark, folder).customers)


def central_tendency(spark: SparkSession, folder: str) -> DataFrame:
    return profile.central_tendency(_tables(spark, folder).customers)


def bin_rules(spark: SparkSession, folder: str) -> DataFrame:
    return profile.bin_rules(profile.female_incomes(_tables(spark, folder).customers))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(profile.female_incomes(_tables(spark, folder).customers))


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_histograms(_named(_tables(spark, folder)))


def locate_bracket(spark: SparkSession, folder: str) -> DataFrame:
    customers = _tables(spark, folder).customers
    return profile.locate_bracket(customers, profile.histogram(profile.female_incomes(customers)))


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.kernel_density(profile.female_incomes(_tables(spark, folder).customers))


def exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers("exploration_job", folder)
    return jobs.exploration_job(spark, _tables(spark, folder), layers,
                                layers.features.removesuffix("features") + "explore_")


# Income diagnosis -------------------------------------------------------------

def _credit_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return income.credit_statistics(t.customers, t.transactions)


def missing_income_credits(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return income.missing_income_credits(t.customers, t.transactions)


def income_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return income.income_consistency(_credit_stats(spark, folder))


def consistent_income(spark: SparkSession, folder: str) -> DataFrame:
    return income.consistent_income(_credit_stats(spark, folder))


def unresolved_credits(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    stats = income.credit_statistics(t.customers, t.transactions)
    return income.unresolved_credits(t.customers, t.transactions, stats)


def mode_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return income.mode_frequency(_credit_stats(spark, folder))


def tiered_income(spark: SparkSession, folder: str) -> DataFrame:
    return income.tiered_income(_credit_stats(spark, folder))


def income_imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return income.income_imputation_audit(_credit_stats(spark, folder))


# Streaming ---------------------------------------------------------------------

def _stream(spark: SparkSession, name: str, folder: str, table: str) -> tuple[str, str, str]:
    """Where a stream reads a table, stored as a file or a folder of files, and keeps its progress and its result.

    Progress lies beside the result, where a later session finds both.
    """
    root = _scratch(spark, "streams", name, folder)
    return f"{folder.rstrip('/')}/{{{table}.parquet}}", f"{root}/progress", f"{root}/result"


def offer_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.offer_features_stream(spark, *_stream(spark, "offer_features", folder, "loan_offers"))


def monthly_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    source, progress, result = _stream(spark, "monthly_activity", folder, "bank_transactions")
    return streams.monthly_activity_stream(spark, source, _tables(spark, folder).customers, progress, result)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "annotations", "hashlib", "DataFrame", "SparkSession", "F", "activity", "assemble", "bias",
    "clean", "faults", "income", "offers", "profile", "series", "jobs",
    "BankTables", "read_bank_tables", "replace_table", "write_table", "streams", "targeting"}]
