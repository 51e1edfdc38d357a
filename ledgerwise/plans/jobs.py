"""End-to-end jobs: raw layer, cleaning, the feature table and its extended variant.

Each job is a plain function over DataFrames.  Intermediate tables that are
read by several later steps are written once and re-read, which cuts the
lineage and lets every later statistic scan a stored table instead of
recomputing the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.activity import customer_transaction_summary
from ledgerwise.operators.assemble import attach_series, consolidate, encode_category
from ledgerwise.operators.clean import impute_age, impute_balance, impute_income
from ledgerwise.operators.income import credit_statistics, tiered_income
from ledgerwise.operators.offers import REFERENCE_DATE, offer_features
from ledgerwise.operators.profile import (
    column_profile, female_incomes, histogram, locate_bracket, outlier_rows, table_counts,
)
from ledgerwise.operators.select import (
    Selection, prune_distance, prune_pearson, prune_spearman, transform_skew,
)
from ledgerwise.operators.series import series_features
from ledgerwise.operators.stats import zero_variance
from ledgerwise.session import stored
from ledgerwise.sources.schemas import RAW_SCHEMAS
from ledgerwise.sources.tables import (
    BankTables, Dataset, read_dataset, read_declared, replace_table, write_path, write_table,
)

NEVER_CANDIDATES = ("ID", "LABEL")


@dataclass(frozen=True)
class Layers:
    """Names of the tables each layer writes, and their storage format."""

    raw: dict[str, str] = field(default_factory=lambda: {
        "bank_customers": "raw_customers", "bank_transactions": "raw_transactions",
        "loan_offers": "raw_loan_offers"})
    prep_customer: str = "prep_customer"
    prep_transactions: str = "prep_transactions"
    consolidated: str = "consolidated"
    features: str = "features"
    row_counts: str = "row_counts"
    fmt: str = "parquet"

    def prefixed(self, prefix: str) -> Layers:
        """The same layers under other table names, so that jobs can run side by side."""
        return Layers({k: prefix + v for k, v in self.raw.items()}, prefix + self.prep_customer,
                      prefix + self.prep_transactions, prefix + self.consolidated,
                      prefix + self.features, prefix + self.row_counts, self.fmt)


def load_raw_layer(spark: SparkSession, folder: str, layers: Layers = Layers(),
                   fmt: str = "parquet") -> DataFrame:
    """Read the three raw files with their declared schemas, write the raw tables
    and report rows and distinct customers of each written table.

    A file whose columns or types differ from the declaration fails the job.
    """
    written = {}
    for name, schema in RAW_SCHEMAS.items():
        df = read_declared(spark, f"{folder.rstrip('/')}/{name}.{fmt}", schema, name, fmt)
        write_table(df, layers.raw[name], layers.fmt)
        written[name] = spark.table(layers.raw[name])
    return table_counts(written)


def prepare(customers: DataFrame, txns: DataFrame, leading: str = "pre_movement"
            ) -> tuple[DataFrame, DataFrame]:
    """Cleaned customers (income, then age) and transactions (balances)."""
    return impute_age(impute_income(customers, txns)), impute_balance(txns, leading)


def prepare_stored(customers: DataFrame, txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What :func:`prepare` returns, stored, for jobs that read it several times."""
    prep_customers, prep_txns = prepare(customers, txns)
    return stored(prep_customers), stored(prep_txns)


def write_counted(tables: dict[str, DataFrame], layers: Layers) -> None:
    """Write tables, and to ``layers.row_counts`` how many rows each one got."""
    rows = [(name, write_table(df, name, layers.fmt)) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    write_table(spark.createDataFrame(rows, "table_name string, row_count long"), layers.row_counts, layers.fmt)


def clean_job(spark: SparkSession, customers: DataFrame, txns: DataFrame,
              layers: Layers = Layers()) -> DataFrame:
    """Impute incomes and ages, repair balances, write both prepared tables.

    Returns the prepared customers as written.  How many rows each table got
    is written to the table ``layers.row_counts``.
    """
    prep_customers, prep_txns = prepare(customers, txns)
    write_counted({layers.prep_customer: prep_customers, layers.prep_transactions: prep_txns}, layers)
    return spark.table(layers.prep_customer)


def export_prepared_folders(customers: DataFrame, txns: DataFrame, root: str,
                            fmt: str = "parquet") -> DataFrame:
    """Write the prepared customers and transactions to ``{root}/prep_customer``
    and ``{root}/prep_transactions`` and report the rows written to each."""
    prep_customers, prep_txns = prepare(customers, txns)
    rows = [("prep_customer", write_path(prep_customers, f"{root}/prep_customer", fmt)),
            ("prep_transactions", write_path(prep_txns, f"{root}/prep_transactions", fmt))]
    return customers.sparkSession.createDataFrame(rows, "table_name string, row_count bigint")


def consolidated_table(customers: DataFrame, txns: DataFrame, offers: DataFrame,
                       reference_date: str = REFERENCE_DATE, level: str = "MONTH",
                       spent_base: str = "declared", with_series: bool = False) -> DataFrame:
    """One row per customer: transaction summary (optionally the 96 series
    features), then the seven offer features; numeric NULLs become 0."""
    summary = customer_transaction_summary(txns, customers, level, spent_base)
    if with_series:
        summary = attach_series(summary, series_features(txns))
    return consolidate(summary, offer_features(offers, reference_date))


def feature_job(spark: SparkSession, customers: DataFrame, txns: DataFrame,
                offers: DataFrame, reference_date: str = REFERENCE_DATE,
                level: str = "MONTH", threshold: float = 0.80,
                layers: Layers = Layers()) -> DataFrame:
    """Consolidated table, gender encoding, Pearson pruning and skew transforms.

    Writes the consolidated and the features tables and returns the latter.
    ``customers`` and ``txns`` are the prepared tables.
    """
    write_table(consolidated_table(customers, txns, offers, reference_date, level),
                layers.consolidated, layers.fmt)
    encoded = encode_category(spark.table(layers.consolidated), "GENDER", default=1)
    candidates = [c for c in encoded.columns if c not in NEVER_CANDIDATES]
    kept = prune_pearson(encoded, candidates, threshold).kept
    pruned = encoded.select("ID", *kept, "LABEL")
    transformed, _ = transform_skew(pruned, kept)
    write_table(transformed, layers.features, layers.fmt)
    return spark.table(layers.features)


def run_all_layers(spark: SparkSession, folder: str, layers: Layers = Layers()) -> DataFrame:
    """Raw layer, cleaning and feature job in order, each reading the tables that the one before it wrote.

    Returns one row for each of the seven tables: layer, table_name, row_count and distinct_ids.
    """
    def written(table: str) -> DataFrame:
        return read_dataset(spark, Dataset(table=table, fmt=layers.fmt))

    load_raw_layer(spark, folder, layers)
    raw = {name: written(table) for name, table in layers.raw.items()}
    clean_job(spark, raw["bank_customers"], raw["bank_transactions"], layers)
    prepared = {"prep_customer": written(layers.prep_customer), "prep_transactions": written(layers.prep_transactions)}
    feature_job(spark, *prepared.values(), raw["loan_offers"], layers=layers)
    by_layer = {"raw": raw, "intermediate": prepared, "primary": {"consolidated": written(layers.consolidated)},
                "feature": {"features": written(layers.features)}}
    parts = [table_counts(tables).select(F.lit(layer).alias("layer"), "*") for layer, tables in by_layer.items()]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class SelectionLog:
    """Which step removed each feature (``kept`` for survivors), and which were constant."""

    steps: list[tuple[str, str]] = field(default_factory=list)
    constant: list[str] = field(default_factory=list)
    #: Findings: step, feature, other feature, value, transform.
    evidence: list[tuple[str, str, str | None, float | None, str | None]] = field(default_factory=list)

    def record(self, step: str, selection: Selection) -> None:
        """Note what a pruning step dropped, and the pairs it found."""
        self.steps += [(c, step) for c in selection.dropped]
        pairs = selection.report
        columns = ("later_feature", "earlier_feature") if "later_feature" in pairs.columns else ("feature_2", "feature_1")
        value = next(c for c in ("abs_r", "rho", "dcor") if c in pairs.columns)
        self.evidence += [(step, *r, None) for r in pairs.select(*columns, value).collect()]  # few: pairs of columns


def selection_rounds(df: DataFrame, cols: list[str], key: str = "ID",
                     log: SelectionLog | None = None) -> tuple[DataFrame, list[str]]:
    """Pearson 0.80, skew transform, variance check, Pearson 0.85, Spearman 0.80,
    distance correlation 0.85; returns the transformed table and kept columns.

    The variance check reports constant columns and drops nothing.
    """
    log = log if log is not None else SelectionLog()
    first = prune_pearson(df, cols, 0.80)
    log.record("pearson_080", first)
    table, skews = transform_skew(df.select(key, *first.kept, *[c for c in df.columns
                                                            if c in NEVER_CANDIDATES and c != key]),
                              first.kept)
    log.constant = [r["feature"] for r in zero_variance(table, first.kept).where("is_constant").collect()]  # at most all features
    log.evidence += [("skew", r["feature"], None, r["skewness"], r["transform"]) for r in skews.collect()]
    log.evidence += [("variance", c, None, 0.0, None) for c in log.constant]
    second = prune_pearson(table, first.kept, 0.85)
    log.record("pearson_085", second)
    third = prune_spearman(table, second.kept, 0.80, key)
    log.record("spearman_080", third)
    fourth = prune_distance(table, third.kept, 0.85, key)
    log.record("distance_085", fourth)
    log.steps += [(c, "kept") for c in fourth.kept]
    extra = [c for c in table.columns if c in NEVER_CANDIDATES and c != key]
    return table.select(key, *fourth.kept, *extra), fourth.kept


def extended_feature_job(spark: SparkSession, customers: DataFrame, txns: DataFrame,
                         offers: DataFrame, reference_date: str = REFERENCE_DATE,
                         layers: Layers = Layers()) -> DataFrame:
    """Extended variant: adds the rolling and lag series features (128
    columns), encodes unknown gender as NULL, runs the chained selection and
    replaces the features table."""
    replace_table(consolidated_table(customers, txns, offers, reference_date,
                                     spent_base="observed", with_series=True),
                  layers.consolidated, layers.fmt)
    encoded = encode_category(spark.table(layers.consolidated), "GENDER", default=None)
    candidates = [c for c in encoded.columns if c not in NEVER_CANDIDATES]
    table, _ = selection_rounds(encoded, candidates)
    replace_table(table, layers.features, layers.fmt)
    return spark.table(layers.features)


def exploration_job(spark: SparkSession, tables: BankTables, layers: Layers = Layers(),
                    prefix: str = "explore_") -> DataFrame:
    """Counts, column profiles, income tiers, age outliers and their histogram
    brackets, each written as a report table, ending with the cleaning job.

    Returns one row per written report with its row count.
    """
    named = {"bank_customers": tables.customers, "bank_transactions": tables.transactions,
             "loan_offers": tables.offers}
    stats = credit_statistics(tables.customers, tables.transactions)
    hist = histogram(female_incomes(tables.customers))
    reports = {
        "table_counts": table_counts(named),
        "column_profile": column_profile(named),
        "income_tiers": tiered_income(stats),
        "age_outliers": outlier_rows(tables.customers),
        "age_brackets": locate_bracket(tables.customers, hist),
    }
    rows = [(f"explore_{name}", write_table(df, f"{prefix}{name}", layers.fmt))
            for name, df in reports.items()]
    clean_job(spark, tables.customers, tables.transactions, layers)
    rows += [("prep_customer", spark.table(layers.prep_customer).count()),
             ("prep_transactions", spark.table(layers.prep_transactions).count())]
    return spark.createDataFrame(rows, "table_name string, row_count bigint").withColumn(
        "row_count", F.col("row_count").cast("long"))
