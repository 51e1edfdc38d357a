"""Cleaning: missing incomes, implausible ages and gaps in running balances.

Every repair keeps valid values unchanged and returns one row per input row.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import MONEY_SCALE, to_units
from ledgerwise.operators.ledger import Runs, scan_ranges, sorted_ranges
from ledgerwise.operators.skew import small_side
from ledgerwise.sources.schemas import LEDGER_ORDER

AGE_THRESHOLD = 100
INCOME_BUCKETS = 30
AGE_PLACEHOLDER = 2147483647


def credit_modes(txns: DataFrame, key: str = "ID") -> DataFrame:
    """Most frequent credit amount per customer, the smallest on a tie.

    Counting ``(customer, amount)`` first lets every task combine its rows
    before the shuffle, and the arg-max over ``(count, -amount)`` is itself a
    combinable aggregate, so no customer's amounts are gathered in one place.
    """
    counts = (txns.where(F.col("AMOUNT") > 0)
              .groupBy(key, "AMOUNT").agg(F.count(F.lit(1)).alias("_n")))
    best = F.max(F.struct(F.col("_n"), (-F.col("AMOUNT")).alias("_neg")))
    return (counts.groupBy(key).agg(best.alias("_best"))
            .select(key, (-F.col("_best._neg")).alias("MODE_CREDIT"),
                    F.col("_best._n").alias("MODE_COUNT")))


def impute_income(customers: DataFrame, txns: DataFrame, key: str = "ID") -> DataFrame:
    """Fill a NULL ``INCOME`` with the customer's most frequent credit amount.

    A customer without credits keeps NULL; a declared income, 0 included,
    never changes.  Amounts are compared exactly.  Credits are counted by
    customer and amount before any join, so a busy customer's rows never meet.
    """
    modes = credit_modes(txns, key).select(key, "MODE_CREDIT")
    return (customers.join(modes, on=key, how="left")
            .withColumn("INCOME", F.coalesce(F.col("INCOME"), F.col("MODE_CREDIT")))
            .select(*customers.columns))


def income_brackets(customers: DataFrame, buckets: int = INCOME_BUCKETS) -> DataFrame:
    """Add ``BRACKET``: ``INCOME / (gender's top INCOME / buckets)``, truncated.

    NULL gender forms its own group; genders are compared exactly.  NULL when
    the income or the group's top income is NULL or the top income is 0.  The
    per-gender maxima are one row per gender value and are broadcast only
    after their number is checked.
    """
    tops = small_side(customers.groupBy(F.col("GENDER").alias("_gender"))
                      .agg(F.max("INCOME").alias("_top")))
    joined = customers.join(tops, F.col("GENDER").eqNullSafe(F.col("_gender")),
                            "left").drop("_gender")
    width = F.col("_top") / F.lit(float(buckets))
    bracket = F.when(F.col("_top") != 0, F.col("INCOME") / width).try_cast("int")
    return joined.withColumn("BRACKET", bracket).drop("_top")


def impute_age(customers: DataFrame, threshold: int = AGE_THRESHOLD,
               buckets: int = INCOME_BUCKETS) -> DataFrame:
    """Replace ``AGE >= threshold`` by the median age of its gender and income bracket.

    Donors are customers with an age below the threshold and non-NULL gender
    and bracket; the median interpolates between the two middle ages.  An
    outlier without donors, or with NULL gender or bracket, keeps its age.
    ``AGE`` comes back as a double; columns keep their order.
    """
    cols = customers.columns
    ranked = income_brackets(customers, buckets)
    donors = (ranked.where((F.col("AGE") < threshold) & F.col("GENDER").isNotNull()
                           & F.col("BRACKET").isNotNull())
              .groupBy("GENDER", "BRACKET").agg(F.median("AGE").alias("_median")))
    joined = ranked.join(small_side(donors), on=["GENDER", "BRACKET"], how="left")
    age = (F.when((F.col("AGE") >= threshold) & F.col("_median").isNotNull(), F.col("_median"))
           .otherwise(F.col("AGE").cast("double")))
    return joined.withColumn("AGE", age).select(*cols)


@dataclass
class _Known:
    """A known balance, and the movements from a customer's first row through it: their sum and number, and its own."""

    balance: float
    total: int
    count: int
    own: int
    has_own: int


@dataclass
class _Part:
    """Consecutive rows of a customer: sum and number of their amounts, first and last known balance."""

    total: int
    count: int
    first: _Known | None
    last: _Known | None


def _joined(a: _Part, b: _Part) -> _Part:
    def later(k: _Known | None) -> _Known | None:
        return k and replace(k, total=k.total + a.total, count=k.count + a.count)

    return _Part(a.total + b.total, a.count + b.count, a.first or later(b.first), later(b.last) or a.last)


def impute_balance(txns: DataFrame, leading: str = "pre_movement", key: str = "ID",
                   order: str = LEDGER_ORDER) -> DataFrame:
    """Rebuild NULL running balances per customer from known balances and amounts.

    Rows are in ledger order (``order``).  After a known balance ``k``, a NULL
    balance is ``BALANCE_k`` plus the amounts after ``k`` through the row.
    Before the first known balance:

    * ``leading="pre_movement"`` (the default) subtracts the amounts from the row up to, but
      excluding, ``k`` (treating the known balance as if it were taken before
      its own movement), and gives NULL when ``AMOUNT_k`` is NULL after ``k``
      or all subtracted amounts are NULL;
    * ``leading="ledger"`` subtracts the amounts after the row through ``k``,
      so every filled balance agrees with the ledger; NULL amounts count as 0.

    A customer without any known balance keeps NULLs.  Sums are exact integers.
    The ledger is cut into ranges of equal row count, whatever customers they
    belong to; sums and the nearest known balances are carried across the cuts.
    """
    if leading not in ("pre_movement", "ledger"):
        raise ValueError("leading must be 'pre_movement' or 'ledger'")
    ranges = sorted_ranges(txns, key, [order]).withColumn("_units", to_units("AMOUNT"))

    def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        units = table.column("_units")
        return (pc.fill_null(units, 0).to_numpy(), units.is_valid().to_numpy().astype(np.int64),
                table.column("BALANCE").cast(pa.float64()).to_numpy())

    def summary(table: pa.Table, start: int, end: int) -> _Part:
        part = table.slice(start, end - start)
        units, has, balance = numbers(part)
        total, count = np.cumsum(units), np.cumsum(has)
        known = np.flatnonzero(part.column("BALANCE").is_valid().to_numpy())
        marks = [_Known(float(balance[i]), int(total[i]), int(count[i]), int(units[i]), int(has[i])) for i in known[[0, -1]]
                 ] if len(known) else [None, None]
        return _Part(int(total[-1]), int(count[-1]), *marks)

    def fill(table: pa.Table, runs: Runs, before: _Part | None, after: _Part | None) -> pa.Table:
        units, has, balance = numbers(table)
        known = table.column("BALANCE").is_valid().to_numpy()
        row = np.arange(len(units))
        base = lambda x: np.repeat(np.concatenate(([0], x))[runs.starts], runs.ends - runs.starts)
        total, count = np.cumsum(units), np.cumsum(has)
        total, count = total - base(total), count - base(count)
        if before:
            total[:runs.ends[0]] += before.total
            count[:runs.ends[0]] += before.count
        # the last known balance up to each row, and the first one of each customer
        last = np.maximum.accumulate(np.where(known, row, -1))
        has_last = last >= runs.starts[runs.owner]
        at = np.maximum(last, 0)
        l_balance, l_total, l_has = balance[at], total[at], has[at]
        if before and before.last:
            open_ = ~has_last & (runs.owner == 0)
            l_balance[open_], l_total[open_], l_has[open_] = before.last.balance, before.last.total, before.last.has_own
            has_last |= open_
        following = np.minimum.accumulate(np.where(known, row, len(row))[::-1])[::-1][runs.starts]
        has_first, at = following < runs.ends, np.minimum(following, len(row) - 1)
        first = [x[at] for x in (balance, total, count, units, has)]
        if after and after.first and not has_first[-1]:
            f = after.first
            for x, value in zip(first, (f.balance, f.total + total[-1], f.count + count[-1], f.own, f.has_own), strict=True):
                x[-1] = value
            has_first[-1] = True
        f_balance, f_total, f_count, f_units, f_has = (x[runs.owner] for x in first)
        forward = l_balance + (total - l_total) / MONEY_SCALE
        if leading == "pre_movement":
            fits = np.where(has_last, l_has == 1, (f_count - f_has) - (count - has) > 0)
            backward = f_balance - ((f_total - f_units) - (total - units)) / MONEY_SCALE
        else:
            fits, backward = np.ones(len(row), bool), f_balance - (f_total - total) / MONEY_SCALE
        fits &= has_last | has_first[runs.owner]
        filled = np.where(known, balance, np.where(has_last, forward, backward))
        filled = pa.array(filled, mask=~(known | fits)).cast(table.schema.field("BALANCE").type)
        return table.set_column(table.schema.get_field_index("BALANCE"), "BALANCE", filled).select(txns_columns)

    txns_columns = txns.columns
    return scan_ranges(ranges, key, ["_units", "BALANCE"], summary, _joined, fill, txns.schema)


#: Incomes that one task holds at once; for each bound it notes a count for every age.
INCOME_RANGE = 50_000


def median_age_within(donors: DataFrame, brackets: DataFrame) -> DataFrame:
    """Median age of the donors of each bracket ``lower <= INCOME < upper``; brackets without donors are left out.

    Donors and bounds are sorted together by income, and the number of donors
    of each age is counted along the way.  What a bracket holds is then the
    count at its upper bound less the one at its lower bound, so brackets may
    overlap and no donor meets a bracket.  Returns ``lower, upper, median``.
    """
    bounds = brackets.select("lower", "upper").distinct()
    bound = lambda column, sign: bounds.select(
        F.col(column).alias("x"), F.lit(0).alias("donors"), F.lit(None).cast("int").alias("AGE"), "lower", "upper", F.lit(sign).alias("sign"))
    none = F.lit(None).cast("double")
    people = donors.groupBy(F.col("INCOME").alias("x"), F.col("AGE").cast("int").alias("AGE")).agg(F.count("*").alias("donors")).select(
        "x", "donors", "AGE", none.alias("lower"), none.alias("upper"), F.lit(0).alias("sign"))
    # All rows are one run; at equal income a bound comes before the donors, whom it doesn't count.
    rows = bound("lower", -1).unionByName(bound("upper", 1)).unionByName(people).withColumn("run", F.lit(0)).withColumn(
        "later", F.col("sign") == 0)

    def summary(table: pa.Table, start: int, end: int) -> Counter:
        part = table.slice(start, end - start)
        part = part.filter(part.column("AGE").is_valid()).group_by("AGE").aggregate([("donors", "sum")])
        return Counter(dict(zip(part.column("AGE").to_pylist(), part.column("donors_sum").to_pylist(), strict=True)))

    def count(table: pa.Table, runs: Runs, before: Counter | None, after: Counter | None) -> pa.Table:
        is_bound = table.column("AGE").is_null().to_numpy()
        people, bounds = table.filter(pa.array(~is_bound)), table.filter(pa.array(is_bound))
        before = before or Counter()
        ages, column = np.unique(np.concatenate((people.column("AGE").to_numpy(), list(before))).astype(np.int32), return_inverse=True)
        counts = np.zeros((bounds.num_rows + 1, len(ages)), np.int64)
        np.add.at(counts, (np.cumsum(is_bound)[~is_bound], column[:people.num_rows]), people.column("donors").to_numpy())
        counts[0, column[people.num_rows:]] += np.array(list(before.values()), np.int64)
        # Row i holds the donors between bounds i - 1 and i.
        counts = np.cumsum(counts, axis=0)[:-1]
        at, age = np.nonzero(counts)
        sign = bounds.column("sign").to_numpy()
        return bounds.select(["lower", "upper"]).take(pa.array(at)).append_column("AGE", pa.array(ages[age])).append_column(
            "n", pa.array(counts[at, age] * sign[at]))

    ranges = sorted_ranges(rows, "run", ["x", "later"], INCOME_RANGE)
    counted = scan_ranges(ranges, "run", ["AGE", "donors"], summary, Counter.__add__, count, "lower double, upper double, AGE int, n long")
    return (counted.groupBy("lower", "upper", "AGE").agg(F.sum("n").alias("n")).where("n > 0")
            .groupBy("lower", "upper").agg(F.percentile("AGE", 0.5, F.col("n")).alias("median")))


def impute_age_by_histogram(customers: DataFrame, threshold: int = AGE_THRESHOLD,
                            margin: float = 5000.0) -> DataFrame:
    """Variant of the age repair that uses the female-income histogram.

    The histogram covers female incomes with the chosen bin count.  An
    outlier's bracket is the bin holding its income, or ``income +/- margin``
    when the income lies outside the histogram.  Donors are customers of any
    gender whose income lies in the bracket (half-open, even for the last
    bin) and whose age is known and not the placeholder, ages at or above the
    threshold included.  The outlier's age becomes the donors' interpolated
    median; without donors or income it stays.  ``AGE`` comes back as a
    double.  All outliers are repaired in one set-based pass, so a repaired
    age never becomes a donor.
    """
    from ledgerwise.operators.profile import female_incomes, histogram, locate_bracket

    brackets = locate_bracket(customers, histogram(female_incomes(customers)), "INCOME", threshold, margin).where("lower is not null")
    donors = customers.where(F.col("AGE").isNotNull() & (F.col("AGE") != AGE_PLACEHOLDER) & F.col("INCOME").isNotNull())
    medians = brackets.join(small_side(median_age_within(donors, brackets)), ["lower", "upper"]).select("ID", "median")
    return customers.join(medians, "ID", "left").withColumn("AGE", F.coalesce("median", F.col("AGE").cast("double"))).select(*customers.columns)


def age_imputation_compare(customers: DataFrame, threshold: int = AGE_THRESHOLD) -> DataFrame:
    """For each implausible age: the bracket-median and the histogram-bracket repair."""
    outliers = customers.where(F.col("AGE") >= threshold).select(
        "ID", F.col("AGE").alias("original_age"))
    by_bracket = impute_age(customers, threshold).select("ID", F.col("AGE").alias("bracket_age"))
    by_hist = impute_age_by_histogram(customers, threshold).select(
        "ID", F.col("AGE").alias("histogram_age"))
    return (outliers.join(by_bracket, on="ID").join(by_hist, on="ID")
            .withColumn("same", F.col("bracket_age") == F.col("histogram_age")))
