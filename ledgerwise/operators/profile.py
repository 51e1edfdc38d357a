"""Profiling and data quality: counts, column profiles, missing values, date
ranges, outliers, bin rules, histograms and kernel density.

Every report is a small DataFrame computed by distributed aggregates; only
one-row results (such as bin bounds) are read back to size the next step.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from ledgerwise.functions.exprs import exact_equals, null_if_nan
from ledgerwise.session import stored

AGE_PLACEHOLDER = 2147483647
OUT_OF_RANGE_MARGIN = 5000.0
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def _missing(col: str, dtype) -> Column:
    c = F.col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_counts(tables: dict[str, DataFrame], key: str = "ID") -> DataFrame:
    """Rows and distinct keys per table; a NULL key counts as one value."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"),
               (F.count_distinct(key) + F.max(F.col(key).isNull().cast("long")))
               .alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.coalesce("distinct_ids", F.lit(0).cast("long")).alias("distinct_ids"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing (NULL or NaN) count and percentage per column, most missing first."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(_missing(f.name, f.dataType)).alias(f"m{i}")
                       for i, f in enumerate(fields)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, f in enumerate(fields)]))
        parts.append(agg.select(F.lit(name).alias("table_name"), "_rows", stack.alias("_s"))
                     .select("table_name", "_s.column_name", "_s.missing",
                             F.coalesce(F.try_divide(F.col("_s.missing") * 100.0, F.col("_rows")),
                                        F.lit(0.0)).alias("missing_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("missing_pct"), "table_name", "column_name")


def date_range(tables: dict[str, DataFrame], date: str = "DATE") -> DataFrame:
    """Earliest and latest date of each table."""
    parts = [df.agg(F.min(date).alias("min_date"), F.max(date).alias("max_date"))
             .select(F.lit(name).alias("table_name"), "min_date", "max_date")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_one(name: str, df: DataFrame, approximate: bool) -> DataFrame:
    exprs, specs = [F.count(F.lit(1)).alias("_rows")], []
    for i, f in enumerate(df.schema.fields):
        c, t = F.col(f.name), f.dataType
        numeric = isinstance(t, NumericType)
        value = null_if_nan(c.cast("double")) if numeric else c
        present = F.when(~_missing(f.name, t), value)
        exprs.append(F.count_if(_missing(f.name, t)).alias(f"miss{i}"))
        if approximate:
            exprs.append(F.approx_count_distinct(present, 0.01).alias(f"dist{i}"))
        if numeric:
            x = present
            exprs += [
                F.count_if(x == 0).alias(f"zero{i}"), F.count_if(x < 0).alias(f"neg{i}"),
                F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"std{i}"), F.count(x).alias(f"n{i}"),
                F.skewness(x).alias(f"g1{i}"), F.kurtosis(x).alias(f"g2{i}"),
            ]
            if approximate:
                exprs.append(F.percentile_approx(x, QUANTILES, 10_000).alias(f"q{i}"))
        if isinstance(t, StringType):
            exprs += [F.min(F.char_length(c)).alias(f"minlen{i}"),
                      F.max(F.char_length(c)).alias(f"maxlen{i}")]
        specs.append((i, f, numeric, isinstance(t, StringType)))
    wide = df.agg(*exprs)

    def none(t: str) -> Column:
        return F.lit(None).cast(t)

    rows = []
    for i, f, numeric, is_string in specs:
        n = F.col(f"n{i}").cast("double") if numeric else None
        if numeric:
            g1, g2 = F.col(f"g1{i}"), F.col(f"g2{i}")
            skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
            kurt = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
            quantiles = ([F.col(f"q{i}").getItem(j).cast("double") for j in range(5)]
                         if approximate else [none("double")] * 5)
            num = [F.col(f"zero{i}"), F.col(f"neg{i}"), F.col(f"min{i}"), F.col(f"max{i}"),
                   F.col(f"mean{i}"), F.col(f"std{i}"), *quantiles, skew, kurt]
        else:
            num = [none("long"), none("long"), *[none("double")] * 4,
                   *[none("double")] * 5, none("double"), none("double")]
        lens = ([F.col(f"minlen{i}"), F.col(f"maxlen{i}")] if is_string
                else [none("int"), none("int")])
        names = ["zeros", "negatives", "min_value", "max_value", "mean_value", "std_value",
                 "p05", "p25", "p50", "p75", "p95", "skewness", "kurtosis"]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col("_rows").alias("n_rows"),
            F.col(f"miss{i}").alias("missing"),
            (F.col(f"dist{i}").cast("long") if approximate else none("long"))
            .alias("distinct_values"),
            *[v.alias(k) for k, v in zip(names, num)],
            lens[0].cast("int").alias("min_length"), lens[1].cast("int").alias("max_length")))
    return (wide.select(F.explode(F.array(*rows)).alias("_r"))
            .select(F.lit(name).alias("table_name"), "_r.*"))


def column_profile(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """One row per column of each table: counts, moments, quantiles, string lengths.

    Quantiles interpolate linearly between order statistics; skewness and
    kurtosis are the bias-adjusted sample measures G1 and G2 (excess).  With
    ``approximate=True`` distinct counts (about 1% error) and quantiles
    (rank error at most n/10000) come from sketches that merge in every task,
    for tables too large for exact ones.  Dates get counts only.
    """
    parts = [_profile_one(name, df, approximate) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if approximate:
        return out
    from ledgerwise.operators.stats import order_statistics

    # Exact distinct counts and quantiles come from one table of distinct
    # values per column, instead of one distinct aggregate per column.
    counted = stored(distinct_values(tables))
    distinct = counted.groupBy("_g").agg(F.count(F.lit(1)).alias("_distinct"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    numeric = counted.where(F.col("_x").isNotNull()).select("_g", "_x", "_c")
    qs = order_statistics(numeric, "_g", "_x", QUANTILES, counted=True)
    qs = qs.groupBy("_g").agg(*[F.max(F.when(F.col("p") == q, F.col("value"))).alias(f"_{n}")
                               for q, n in zip(QUANTILES, names)])
    cols = out.columns
    keyed = out.withColumn("_g", F.concat_ws("\u0001", "table_name", "column_name"))
    joined = (keyed.join(F.broadcast(qs), on="_g", how="left")
              .join(F.broadcast(distinct), on="_g", how="left"))
    replaced = {n: F.col(f"_{n}") for n in names}
    replaced["distinct_values"] = F.coalesce("_distinct", F.lit(0).cast("long"))
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in cols])


def distinct_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column and distinct non-missing value, with its count ``_c``.

    Numbers are compared as doubles (``_x``, -0.0 as 0.0), other values as
    strings (``_s``); ``_g`` names table and column.
    """
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            c = F.col(f.name)
            numeric = isinstance(f.dataType, NumericType)
            value = (null_if_nan(c.cast("double")) + F.lit(0.0)) if numeric else c
            # Counted column by column, so what is sent and compared is a value alone.
            counts = df.select(value.alias("_v")).where("_v is not null").groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
            none = lambda kind: F.lit(None).cast(kind)
            parts.append(counts.select(
                F.lit(f"{name}\u0001{f.name}").alias("_g"), (F.col("_v") if numeric else none("double")).alias("_x"),
                (none("string") if numeric else F.col("_v").cast("string")).alias("_s"), "_c"))
    return reduce(DataFrame.unionByName, parts)


def numeric_values(tables: dict[str, DataFrame], exclude: tuple[str, ...] = (
        "ID", "__index_level_0__")) -> DataFrame:
    """Every numeric column of every table stacked as ``(table_name, column_name, _x, _g)``.

    ``_g`` joins table and column name; NaN becomes NULL.
    """
    longs = []
    for name, df in tables.items():
        for f in df.schema.fields:
            if isinstance(f.dataType, NumericType) and f.name not in exclude:
                longs.append(df.select(F.lit(name).alias("table_name"),
                                       F.lit(f.name).alias("column_name"),
                                       null_if_nan(F.col(f.name).cast("double")).alias("_x")))
    values = longs[0]
    for p in longs[1:]:
        values = values.unionByName(p)
    return values.withColumn("_g", F.concat_ws("\u0001", "table_name", "column_name"))


def outlier_rows(customers: DataFrame, col: str = "AGE", threshold: int = 100) -> DataFrame:
    """Rows whose ``col`` is at least ``threshold`` (the placeholder included)."""
    return customers.where(F.col(col) >= threshold)


def income_cohort(customers: DataFrame, lo: float = 3000.0, hi: float = 4000.0) -> DataFrame:
    """Customers with ``lo <= INCOME < hi`` and an age other than the placeholder."""
    return customers.where((F.col("INCOME") >= lo) & (F.col("INCOME") < hi)
                           & ~F.col("AGE").eqNullSafe(F.lit(AGE_PLACEHOLDER)))


def value_counts(customers: DataFrame, col: str = "AGE", lo: float = 3000.0,
                 hi: float = 4000.0) -> DataFrame:
    """Frequency of each ``col`` value in the income cohort; NULL is one value."""
    return income_cohort(customers, lo, hi).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def central_tendency(customers: DataFrame, lo: float = 3000.0, hi: float = 4000.0) -> DataFrame:
    """Mean, interpolated median and mode (smallest on a tie) of cohort ages."""
    cohort = income_cohort(customers, lo, hi).where(F.col("AGE").isNotNull())
    counts = cohort.groupBy("AGE").agg(F.count(F.lit(1)).alias("_c"))
    age = F.col("AGE")
    best = F.max(F.struct(F.col("_c"), (-age).alias("_neg")))
    return counts.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n"),
        (F.sum(age * F.col("_c")) / F.sum("_c")).cast("double").alias("mean_age"),
        F.percentile(age, 0.5, F.col("_c")).cast("double").alias("median_age"),
        (-best["_neg"]).cast("int").alias("mode_age"),
        best["_c"].alias("mode_count"))


def female_incomes(customers: DataFrame) -> DataFrame:
    """``INCOME`` of customers whose ``GENDER`` is exactly 'F', NULLs omitted."""
    return (customers.where(exact_equals("GENDER", "F") & F.col("INCOME").isNotNull())
            .select(F.col("INCOME").alias("value")))


def bin_rule_columns(n: Column, lo: Column, hi: Column, q1: Column, q3: Column,
                     std: Column) -> dict[str, Column]:
    """Bin counts by the Sturges, square-root, Scott and Freedman-Diaconis rules."""
    rng = hi - lo
    iqr = q3 - q1
    nd = n.cast("double")
    cube = F.pow(nd, 1.0 / 3.0)
    scott_w = F.lit(3.49) * std / cube
    fd_w = F.lit(2.0) * iqr / cube

    def by_width(width: Column) -> Column:
        return F.when(width.isNull() | (width == 0), F.lit(0).cast("long")).otherwise(
            F.ceil(rng / width).cast("long"))

    sturges = F.when(n > 0, F.ceil(F.log2(nd) + 1).cast("long"))
    fd = by_width(fd_w)
    return {
        "n": n, "min_value": lo, "max_value": hi, "value_range": rng, "iqr": iqr,
        "std_value": std, "sturges": sturges,
        "sqrt_bins": F.ceil(F.sqrt(nd)).cast("long"),
        "scott_bins": F.when(n > 0, by_width(scott_w)),
        "fd_bins": F.when(n > 0, fd),
        "chosen_bins": F.when(F.coalesce(fd, F.lit(0)) > 0, fd)
        .when(n > 0, sturges).otherwise(F.lit(30).cast("long")),
    }


def bin_rules(values: DataFrame, col: str = "value") -> DataFrame:
    """One row: n, range, IQR, sample deviation and bin counts by four rules.

    The chosen count is Freedman-Diaconis when positive, else Sturges, else 30.
    """
    from ledgerwise.operators.stats import order_statistics

    x = F.col(col)
    present = values.where(x.isNotNull()).select(F.lit("v").alias("_g"), x.alias("_x"))
    agg = present.groupBy("_g").agg(
        F.count("_x").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
        F.stddev_samp("_x").alias("_std"))
    quart = (order_statistics(present, "_g", "_x", [0.25, 0.75])
             .groupBy("_g").agg(F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("_q1"),
                                F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("_q3")))
    one = present.sparkSession.range(1).select(F.lit("v").alias("_g"))
    agg = one.join(agg, on="_g", how="left").join(quart, on="_g", how="left").withColumn(
        "_n", F.coalesce("_n", F.lit(0).cast("long")))
    cols = bin_rule_columns(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_q1"),
                            F.col("_q3"), F.col("_std"))
    return agg.select(*[c.alias(k) for k, c in cols.items()])


def bin_index(x: Column, lo: Column, width: Column, bins: Column) -> Column:
    """0-based equal-width bin of ``x``; the top edge belongs to the last bin.

    The arithmetic guess is corrected against the explicit edges
    ``lo + i * width`` so that values on an edge land where the edges say.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), bins - 1).cast("long")
    lower = lo + guess * width
    upper = lo + (guess + 1) * width
    return (F.when((x < lower) & (guess > 0), guess - 1)
            .when((x >= upper) & (guess < bins - 1), guess + 1)
            .otherwise(guess))


def histogram_bounds(values: DataFrame, col: str = "value", bins: int | None = None,
                     max_bins: int | None = None) -> DataFrame:
    """One row with ``n, lo, hi, bins, width`` for an equal-width histogram.

    ``bins`` defaults to the chosen rule; ``max_bins`` caps it.  A constant
    column spans ``value - 0.5`` to ``value + 0.5``.
    """
    rules = bin_rules(values, col)
    chosen = F.lit(bins).cast("long") if bins is not None else F.col("chosen_bins")
    if max_bins is not None:
        chosen = F.least(chosen, F.lit(max_bins).cast("long"))
    same = F.col("min_value") == F.col("max_value")
    lo = F.when(same, F.col("min_value") - 0.5).otherwise(F.col("min_value"))
    hi = F.when(same, F.col("max_value") + 0.5).otherwise(F.col("max_value"))
    return rules.select(F.col("n"), lo.alias("lo"), hi.alias("hi"), chosen.alias("bins"),
                        ((hi - lo) / chosen).alias("width"))


def histogram(values: DataFrame, col: str = "value", bins: int | None = None,
              max_bins: int | None = None) -> DataFrame:
    """Equal-width histogram, empty bins included; counts sum to the non-NULL values."""
    bounds = histogram_bounds(values, col, bins, max_bins).where(F.col("n") > 0)
    return _histogram_rows(values.select(F.lit(0).alias("_g"), F.col(col).alias("_x")),
                           bounds.withColumn("_g", F.lit(0))).drop("_g")


def _histogram_rows(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Histogram per group ``_g``; ``bounds`` holds one small row per group."""
    b = F.broadcast(bounds)
    x = F.col("_x")
    idx = bin_index(x, F.col("lo"), F.col("width"), F.col("bins"))
    counts = (values.where(x.isNotNull()).join(b, on="_g")
              .groupBy("_g", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = b.select("_g", "lo", "width", "bins", "hi",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("bins") - 1)).alias("bin"))
    return (grid.join(counts, on=["_g", "bin"], how="left")
            .select("_g", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    F.when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
                    .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def numeric_histograms(tables: dict[str, DataFrame], exclude: tuple[str, ...] = (
        "ID", "__index_level_0__"), max_bins: int = 1000) -> DataFrame:
    """Histograms of every numeric column of every table in one job.

    Each column gets its own bin count (Freedman-Diaconis, else Sturges,
    else 30, at most ``max_bins``).  Values are stacked into one long column
    keyed by table and column; bounds are one row per column.
    """
    from ledgerwise.operators.stats import order_statistics

    values = numeric_values(tables, exclude)
    x = F.col("_x")
    quart = (order_statistics(values, "_g", "_x", [0.25, 0.75])
             .groupBy("_g").agg(F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("_q1"),
                                F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("_q3")))
    stats = values.where(x.isNotNull()).groupBy("_g").agg(
        F.count(x).alias("_n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"),
        F.stddev_samp(x).alias("_std")).join(quart, on="_g", how="left")
    rules = bin_rule_columns(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_q1"),
                             F.col("_q3"), F.col("_std"))
    chosen = F.least(rules["chosen_bins"], F.lit(max_bins).cast("long"))
    same = F.col("_lo") == F.col("_hi")
    lo = F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    hi = F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    bounds = stats.select("_g", F.col("_n").alias("n"), lo.alias("lo"), hi.alias("hi"),
                          chosen.alias("bins"), ((hi - lo) / chosen).alias("width"))
    spark = values.sparkSession
    names = spark.createDataFrame(
        [(f"{t}\u0001{f.name}", t, f.name) for t, df in tables.items() for f in df.schema.fields
         if isinstance(f.dataType, NumericType) and f.name not in exclude],
        "_g string, table_name string, column_name string")
    hist = _histogram_rows(values.select("_g", "_x"), bounds)
    return (hist.join(F.broadcast(names), on="_g")
            .select("table_name", "column_name", "bin", "lower", "upper", "count"))


def locate_bracket(customers: DataFrame, hist: DataFrame, col: str = "INCOME",
                   threshold: int = 100, margin: float = OUT_OF_RANGE_MARGIN) -> DataFrame:
    """For each ``AGE >= threshold`` row, the histogram bin holding its income.

    Outside the histogram's range the bracket is ``income +/- margin`` with a
    NULL bin; a NULL income gives NULLs.  ``hist`` has one row per bin of equal
    width, so a bin's edges follow from its number and no bins are joined.
    """
    edges = hist.agg(F.min("lower").alias("lo"), F.max("upper").alias("hi"),
                     F.count(F.lit(1)).alias("bins")).first()
    x, bin_, bins = F.col(col), F.lit(None).cast("int"), F.lit(max(edges["bins"], 1))
    lo, hi = (F.lit(edges[c]).cast("double") for c in ("lo", "hi"))
    width = (hi - lo) / bins
    if edges["bins"]:
        bin_ = F.when((x >= lo) & (x <= hi), bin_index(x, lo, width, bins).cast("int"))
    b = F.col("bin")
    upper = F.when(b == bins - 1, hi).otherwise(lo + (b + 1) * width)
    return outlier_rows(customers, "AGE", threshold).select("ID", "AGE", col, bin_.alias("bin")).select(
        "*", F.when(b.isNotNull(), lo + b * width).otherwise(x - margin).alias("lower"),
        F.when(b.isNotNull(), upper).otherwise(x + margin).alias("upper"))


def kernel_density(values: DataFrame, col: str = "value", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points over min..max.

    Bandwidth ``s * n^(-1/5)`` with the sample deviation ``s``.  Identical
    values are counted first, then each distinct value adds its weighted
    kernel to every grid point, and the grid sums are combined per point.
    No rows when fewer than two values or a zero bandwidth.
    """
    x = F.col(col)
    present = values.where(x.isNotNull())
    stats = present.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                        F.stddev_samp(x).alias("s")).first()
    spark = values.sparkSession
    schema = "k int, x double, density double"
    if stats["n"] < 2 or not stats["s"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    h = stats["s"] * n ** -0.2
    counted = present.groupBy(x.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    gridded = counted.select("_v", "_w", k)
    gx = F.lit(lo) + F.col("k") * F.lit((hi - lo) / float(points - 1))
    z = (gx - F.col("_v")) / F.lit(h)
    contrib = F.col("_w") * F.exp(-z * z / 2.0)
    norm = n * h * math.sqrt(2.0 * math.pi)
    return (gridded.groupBy("k").agg(F.sum(contrib).alias("_sum"))
            .select(F.col("k").cast("int").alias("k"),
                    (F.lit(lo) + F.col("k") * F.lit((hi - lo) / float(points - 1))).alias("x"),
                    (F.col("_sum") / F.lit(norm)).alias("density")))

__all__ = [
    "table_counts", "missing_summary", "date_range", "column_profile", "outlier_rows",
    "value_counts", "central_tendency", "female_incomes", "bin_rules", "histogram",
    "histogram_bounds", "numeric_histograms", "locate_bracket", "kernel_density",
    "bin_index", "income_cohort",
]

