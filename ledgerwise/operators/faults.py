"""Faults of raw tables: rows that are repeated, orphaned, misspelt, implausible or break the running balance."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwise.functions.exprs import MONEY_SCALE, to_units
from ledgerwise.operators.clean import AGE_THRESHOLD
from ledgerwise.operators.ledger import Runs, scan_ranges, sorted_ranges
from ledgerwise.operators.offers import ACCEPTED, DECLINED
from ledgerwise.operators.skew import checked_small, expand_counts
from ledgerwise.session import stored
from ledgerwise.sources.schemas import LEDGER_ORDER

#: Differences between a balance and its movements up to this are rounding.
BALANCE_TOLERANCE = 0.005


def copies(rows: DataFrame) -> DataFrame:
    """Rows equal to another one in every column, NULLs included, except one of each set."""
    counted = rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("_more")).where("_more > 0")
    return expand_counts(counted, "_more").select(*rows.columns)


def misspelt(column: str, *values: str) -> Column:
    """Whether a value would be one of ``values`` if letter case and outer white space were ignored, but isn't."""
    plain = F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))
    return plain.isin(*[v.lower() for v in values]) & ~F.col(column).isin(*values)


@dataclass
class _Past:
    """Consecutive rows of a customer, copies taken once: the last known balance and the movements after it, first and last row."""

    balance: float | None
    since: int
    first: tuple
    first_units: int
    last: tuple
    single: bool

    def then(self, later: _Past) -> _Past:
        if self.last == later.first:  # the cut lies between copies of one row
            if later.single:
                return self
            later = replace(later, since=later.since - (later.first_units if later.balance is None else 0))
        if later.balance is None:
            later = replace(later, balance=self.balance, since=self.since + later.since)
        return replace(later, first=self.first, first_units=self.first_units, single=False)


def _repeated(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row of a sorted table equals the one before it."""
    same = np.ones(max(table.num_rows - 1, 0), bool)
    for c in columns:
        x, missing = table.column(c), table.column(c).is_null(nan_is_null=False).to_numpy()
        equal = pc.fill_null(pc.equal(x[:-1], x[1:]), False).to_numpy() | (missing[1:] & missing[:-1])
        if pa.types.is_floating(x.type):
            nan = pc.fill_null(pc.is_nan(x), False).to_numpy()
            equal |= nan[1:] & nan[:-1]
        same &= equal
    return np.concatenate(([False], same))[:table.num_rows]


def ledger_faults(txns: DataFrame, key: str = "ID", order: str = LEDGER_ORDER) -> DataFrame:
    """Repeated rows and rows that break the running balance, told apart by ``_fault``: ``copy`` or ``balance_break``.

    Copies are rows equal to another one in every column, except one of each
    set. A balance breaks if it isn't the customer's last known one plus all movements since; copies count once.

    One sorted pass finds both, as copies lie side by side in it. The ledger is cut into ranges of
    equal row count. Each starts with the last row before it, the last known balance and the
    movements since, so one customer or one repeated row may hold any share of the rows.
    """
    columns = txns.columns
    others = [c for c in columns if c not in (key, order)]
    ranges = sorted_ranges(txns, key, [order, *others]).withColumn("_units", F.coalesce(to_units("AMOUNT"), F.lit(0)))

    def row(table: pa.Table, at: int) -> tuple:
        values = (table.column(c)[at].as_py() for c in columns)
        return tuple("NaN" if v != v else v for v in values)

    def moved_and_known(table: pa.Table, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.where(repeated, 0, table.column("_units").to_numpy()),
                np.flatnonzero(table.column("BALANCE").is_valid().to_numpy() & ~repeated))

    def summary(table: pa.Table, start: int, end: int) -> _Past:
        part = table.slice(start, end - start)
        repeated = _repeated(part, columns)
        units, known = moved_and_known(part, repeated)
        since = known[-1] + 1 if len(known) else 0
        return _Past(part.column("BALANCE")[int(known[-1])].as_py() if len(known) else None, int(units[since:].sum()),
                     row(part, 0), int(units[0]), row(part, -1), bool(repeated[1:].all()))

    def check(table: pa.Table, runs: Runs, before: _Past | None, after: object) -> pa.Table:
        repeated = _repeated(table, columns)
        if before and before.last == row(table, 0):
            repeated[0] = True
        units, known = moved_and_known(table, repeated)
        total = np.cumsum(units)
        balance = table.column("BALANCE").cast(pa.float64()).to_numpy()[known]
        moved = np.diff(total[known], prepend=0) / MONEY_SCALE
        expected = np.concatenate(([np.nan], balance[:-1]))[:len(known)] + moved
        first = np.diff(runs.owner[known], prepend=-1) != 0
        expected[first] = np.nan  # a customer's first known balance has nothing to agree with
        if before and before.balance is not None and len(known) and runs.owner[known[0]] == 0:
            expected[0] = before.balance + (before.since + total[known[0]]) / MONEY_SCALE
        broken = known[np.abs(balance - expected) > BALANCE_TOLERANCE]
        found = np.concatenate((np.flatnonzero(repeated), broken))
        fault = np.repeat(["copy", "balance_break"], [len(found) - len(broken), len(broken)])
        return table.select(columns).take(pa.array(found)).append_column("_fault", pa.array(fault, pa.string()))

    return scan_ranges(ranges, key, [c for c in (*columns, "_units") if c != key], summary, _Past.then, check,
                       StructType([*txns.schema, StructField("_fault", StringType())]))


def balance_breaks(txns: DataFrame, key: str = "ID", order: str = LEDGER_ORDER) -> DataFrame:
    """Rows whose balance isn't the customer's last known one plus all movements since; copies count once."""
    return ledger_faults(txns, key, order).where("_fault = 'balance_break'").drop("_fault")


def unknown_customers(rows: DataFrame, customers: DataFrame, key: str = "ID") -> DataFrame:
    """Rows whose customer isn't in ``customers``. Customers are compared first, so ``rows`` stay where they are if few are unknown."""
    ids = rows.select(key).distinct().join(customers.select(key), key, "left_anti").select(F.col(key).alias("_unknown"))
    few = checked_small(ids)
    ids = ids.hint("shuffle_hash") if few is None else F.broadcast(few)
    return rows.join(ids, F.col(key).eqNullSafe(F.col("_unknown")), "left_semi")


def raw_faults(customers: DataFrame, txns: DataFrame, offers: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """The faulty rows, unchanged, by table and fault. A row may have several faults; a NULL alone is none."""
    ledger = stored(ledger_faults(txns))
    return {
        ("bank_customers", "implausible_age"): customers.where(F.col("AGE") >= AGE_THRESHOLD),
        ("bank_customers", "misspelt"): customers.where(misspelt("GENDER", "M", "F")),
        ("bank_transactions", "copy"): ledger.where("_fault = 'copy'").drop("_fault"),
        ("bank_transactions", "unknown_customer"): unknown_customers(txns, customers),
        ("bank_transactions", "balance_break"): ledger.where("_fault = 'balance_break'").drop("_fault"),
        ("loan_offers", "copy"): copies(offers),
        ("loan_offers", "unknown_customer"): unknown_customers(offers, customers),
        ("loan_offers", "misspelt"): offers.where(misspelt("OUTCOME", ACCEPTED, DECLINED)),
    }


def fault_counts(found: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows and distinct customers of each fault, 0 where there are none."""
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count("*").alias("row_count"), F.countDistinct("ID").alias("distinct_ids")).select(
            F.lit(table).alias("table_name"), F.lit(fault).alias("fault"), "row_count", "distinct_ids")
        for (table, fault), rows in found.items()])
