"""Feature statistics over a wide feature table: Pearson and Spearman
correlation, distance correlation, skewness and variance.

Pairwise statistics use the rows where both features are present.  They are
computed for all pairs in one job: each task reduces its rows to per-pair
moment sums (numpy inside the task), and Spark adds the sums up by pair.
Ranks and distance correlation come from blocks of bounded size, so no step
gathers a column in one task.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import null_if_nan, student_t_two_sided_p
from ledgerwise.operators.ordered import Features
from ledgerwise.operators.skew import small_side
from ledgerwise.session import stored

#: Rows whose order one task compares are about two to this power.
BLOCK_BITS = 17
#: Sorted values that are counted through together are at most two to this power.
PART_BITS = 14
PAIR_MOMENTS_SCHEMA = ("pair long, n long, mx double, my double, sxx double, syy double, "
                       "sxy double, minx double, maxx double, miny double, maxy double")


def _pair_moments_fn(cols: list[str], pairs: list[tuple[int, int]]):
    def run(batches):
        k = len(pairs)
        acc = np.zeros((k, 6))
        lo = np.full((k, 2), np.inf)
        hi = np.full((k, 2), -np.inf)
        for batch in batches:
            arrays = [np.asarray(batch.column(c).to_numpy(zero_copy_only=False), dtype=float)
                      for c in cols]
            for p, (ix, iy) in enumerate(pairs):
                x, y = arrays[ix], arrays[iy]
                both = ~(np.isnan(x) | np.isnan(y))
                if not both.any():
                    continue
                xs, ys = x[both], y[both]
                mx, my = xs.mean(), ys.mean()
                dx, dy = xs - mx, ys - my
                # deviations from the pair's own means; those of two batches are joined
                n, mean_x, mean_y = acc[p, :3]
                total, ax, ay = n + xs.size, mx - mean_x, my - mean_y
                weight = n * xs.size / total
                acc[p, 3:] += ((dx * dx).sum() + weight * ax * ax, (dy * dy).sum() + weight * ay * ay,
                               (dx * dy).sum() + weight * ax * ay)
                acc[p, :3] = total, mean_x + ax * xs.size / total, mean_y + ay * xs.size / total
                lo[p] = np.minimum(lo[p], (xs.min(), ys.min()))
                hi[p] = np.maximum(hi[p], (xs.max(), ys.max()))
        used = acc[:, 0] > 0
        if used.any():
            idx = np.nonzero(used)[0]
            yield pa.RecordBatch.from_arrays([
                pa.array(idx.astype(np.int64)), pa.array(acc[idx, 0].astype(np.int64)),
                *[pa.array(acc[idx, j]) for j in range(1, 6)],
                pa.array(lo[idx, 0]), pa.array(hi[idx, 0]), pa.array(lo[idx, 1]),
                pa.array(hi[idx, 1])],
                names=["pair", "n", "mx", "my", "sxx", "syy", "sxy", "minx", "maxx", "miny",
                       "maxy"])
    return run


def pair_moments(df: DataFrame, cols: list[str], pairs: list[tuple[int, int]]) -> DataFrame:
    """Per pair of columns, over rows where both are non-NULL: n, the sums of
    squared deviations and their products, and extremes.

    Each task emits one row per pair it saw, with deviations from the means of
    that pair's own rows; these are shifted to the common means and summed.
    The intermediate result is bounded by ``partitions x pairs``, not by rows.
    """
    data = df.select(*[null_if_nan(F.col(c).cast("double")).alias(c) for c in cols])
    partial = data.mapInArrow(_pair_moments_fn(cols, pairs), PAIR_MOMENTS_SCHEMA)
    whole = Window.partitionBy("pair")
    mean = lambda m: F.sum(F.col("n") * F.col(m)).over(whole) / F.sum("n").over(whole)
    apart = partial.withColumns({"dx": F.col("mx") - mean("mx"), "dy": F.col("my") - mean("my")})
    shifted = lambda s, a, b: F.sum(F.col(s) + F.col("n") * F.col(a) * F.col(b)).alias(s)
    return apart.groupBy("pair").agg(
        F.sum("n").alias("n"), shifted("sxx", "dx", "dx"), shifted("syy", "dy", "dy"), shifted("sxy", "dx", "dy"),
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))


def _correlation() -> Column:
    """r from a pair's moments; NULL with fewer than two rows or a constant feature."""
    r = F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy"))
    constant = (F.col("minx") == F.col("maxx")) | (F.col("miny") == F.col("maxy"))
    return (F.when((F.col("n") < 2) | constant | (F.col("sxx") <= 0) | (F.col("syy") <= 0), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))


def _pair_table(df: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(names)], "pair long, feature_1 string, feature_2 string")


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Signed Pearson r for every pair (earlier column first), with its row count.

    Over rows where both are present; NULL when fewer than two such rows or a
    feature is constant over them.
    """
    pairs = list(itertools.combinations(range(len(cols)), 2))
    moments = pair_moments(df, cols, pairs)
    names = _pair_table(df, [(cols[i], cols[j]) for i, j in pairs])
    return (names.join(moments, on="pair", how="left")
            .select("pair", "feature_1", "feature_2",
                    F.coalesce("n", F.lit(0).cast("long")).alias("n"), _correlation().alias("r"))
            .orderBy("pair").drop("pair"))


def order_statistics(long: DataFrame, group: str, value: str,
                     probs: list[float], counted: bool = False,
                     discrete: bool = False) -> DataFrame:
    """Exact quantiles with linear interpolation, per ``group``.

    For probability ``p`` over ``n`` values the result is
    ``x[k] + (h - k) (x[k+1] - x[k])`` with ``h = (n - 1) p`` and ``k = floor(h)``
    (0-based order statistics).  Identical values are counted first, the
    distinct values are range-sorted and cut into small parts, whose numbers of
    values tell which of them hold the wanted ranks.  Only these parts are
    counted through, so no task holds a whole column or a whole group.
    Returns ``group, p, value``.
    With ``counted=True``, ``long`` already holds one row per distinct value
    with its count in ``_c``.  With ``discrete=True`` the result is the
    actual value at 1-based rank ``ceil(n p)`` (the lower middle value for
    ``p = 0.5``) instead of an interpolation.
    """
    if counted:
        distinct = long
    else:
        present = long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
        distinct = present.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    # Consecutive rows of one sorted partition share a part.
    ordered = stored(distinct.orderBy(group, value).withColumn("_part", F.shiftright(F.monotonically_increasing_id(), PART_BITS)))
    totals = ordered.groupBy(group, "_part").agg(F.sum("_c").alias("_t"))
    before = (Window.partitionBy(group).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = totals.select(group, "_part", "_t", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"),
                          F.sum("_t").over(Window.partitionBy(group)).alias("_n"))
    wanted = (sizes.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
              .withColumn("_h", (F.ceil(F.col("_n") * F.col("p")) - 1).cast("double")
                          if discrete else (F.col("_n") - 1) * F.col("p"))
              .withColumn("_k", F.greatest(F.floor("_h"), F.lit(0)).cast("long"))
              .withColumn("_k1", F.least(F.col("_k") + 1, F.col("_n") - 1)))

    def holds(rank: str, first: Column, end: Column) -> Column:
        return (F.col(rank) >= first) & (F.col(rank) < end)

    start, end = F.col("_o"), F.col("_o") + F.col("_t")
    wanted = small_side(wanted.where(holds("_k", start, end) | holds("_k1", start, end)).drop("_n", "_t"))
    within = (Window.partitionBy("_part", group, "p").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ordered.join(wanted, on=[group, "_part"]).withColumn("_end", F.col("_o") + F.sum("_c").over(within))
    first, end = F.col("_end") - F.col("_c"), F.col("_end")
    picked = (ranked.where(holds("_k", first, end) | holds("_k1", first, end)).withColumn("_x", F.col(value).cast("double"))
              .groupBy(group, "p", "_h", "_k").agg(F.max(F.when(holds("_k", first, end), F.col("_x"))).alias("_a"),
                                                   F.max(F.when(holds("_k1", first, end), F.col("_x"))).alias("_b")))
    return picked.select(group, "p", (F.col("_a") + (F.col("_h") - F.col("_k"))
                                      * (F.col("_b") - F.col("_a"))).alias("value"))


def spearman_pairs(df: DataFrame, cols: list[str], key: str = "ID") -> DataFrame:
    """Spearman rho and two-sided p-value for each pair with ``feature_1 < feature_2`` by name.

    Ranks are average ranks over the rows where both features are present.
    rho is NULL when fewer than three rows or a feature is constant; the p-value
    uses Student's t with ``n - 2`` degrees of freedom and is 0 at ``|rho| = 1``.
    Ordered by rho, highest first.
    """
    names = sorted(cols)
    features = Features(df, names, 1 << BLOCK_BITS)
    sums = features.products(lambda x, less, same, below, side: less + (same - side.n) / 2)
    rows = []
    for number, (i, j) in enumerate(features.pairs):
        x, y = (features.sides[s] for s in features.of_pair((i, j)))
        rho = None
        if x.n >= 3 and not x.constant and not y.constant:
            s = sums[number]
            rho = max(-1.0, min(1.0, s["xy"] / (math.sqrt(s["xx"]) * math.sqrt(s["yy"]))))
        rows.append((names[i], names[j], x.n, rho))
    out = df.sparkSession.createDataFrame(rows, "feature_1 string, feature_2 string, n long, rho double")
    dof = F.col("n") - 2
    t = F.col("rho") * F.sqrt(dof.cast("double") / (1 - F.col("rho") * F.col("rho")))
    p = (F.when(F.col("rho").isNull(), F.lit(None).cast("double"))
         .when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0))
         .otherwise(student_t_two_sided_p(t, dof)))
    return out.withColumn("p_value", p).orderBy(F.desc_nulls_last("rho"), "feature_1", "feature_2")


def skew_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` per feature and the transform it calls for.

    ``log1p`` above 1, ``sqrt`` above 0.5, ``none`` from 0 to 0.5 or when
    undefined, ``square`` from -1 to 0, ``reflect_log1p`` below -1.  Most
    skewed first, undefined last.
    """
    row = [F.struct(F.lit(c).alias("feature"),
                    F.count(null_if_nan(F.col(c).cast("double"))).alias("n"),
                    F.skewness(null_if_nan(F.col(c).cast("double"))).alias("skewness"))
           for c in cols]
    s = F.col("skewness")
    band = (F.when(s > 1, "log1p").when(s > 0.5, "sqrt").when(s >= 0, "none")
            .when(s >= -1, "square").when(s < -1, "reflect_log1p").otherwise("none"))
    return (df.agg(F.array(*row).alias("_a")).select(F.explode("_a").alias("_s"))
            .select("_s.*").withColumn("transform", band)
            .orderBy(F.desc_nulls_last("skewness"), "feature"))


def zero_variance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population variance per feature and whether all its values are equal."""
    row = [F.struct(F.lit(c).alias("feature"),
                    F.var_pop(null_if_nan(F.col(c).cast("double"))).alias("var_pop"),
                    (F.min(null_if_nan(F.col(c).cast("double")))
                     == F.max(null_if_nan(F.col(c).cast("double")))).alias("is_constant"))
           for c in cols]
    return df.agg(F.array(*row).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def distance_correlation(df: DataFrame, cols: list[str], key: str = "ID", block_bits: int = BLOCK_BITS) -> DataFrame:
    """Distance correlation (biased estimator) for each pair with ``feature_1 < feature_2``.

    Over the rows where both are present.  0 when either feature is constant,
    NULL without rows; ``above_half`` flags ``dcor > 0.5``.  Ordered by dcor,
    highest first.

    The sum of ``|x_i - x_j||y_i - y_j|`` is the plain product sum plus twice
    the part of rows whose order differs between the features. Both that part and
    the sums of distances ``a_i = sum_j |x_i - x_j|`` come from blocks of about
    ``2^block_bits`` rows, in ``n log n`` altogether.
    """
    names = sorted(cols)
    features = Features(df, names, 1 << block_bits, centred=True)
    distances = features.products(lambda x, less, same, below, side: (2 * less - side.n) * x + side.sum - 2 * below)
    crossings = features.crossings()

    def covariance(n: int, products: float, ab: float, a: float, b: float) -> float:
        return products / n ** 2 - 2 * ab / n ** 3 + a * b / n ** 4

    rows = []
    for number, (i, j) in enumerate(features.pairs):
        x, y = (features.sides[s] for s in features.of_pair((i, j)))
        n, dcor = x.n, None
        if n:
            s, c = distances[number], crossings[number]
            xy = covariance(n, 2 * (n * c["xy"] - x.sum * y.sum + 2 * c["crossed"]), s["xy"], s["x"], s["y"])
            own = [covariance(n, 2 * (n * v.squares - v.sum ** 2), squares, a, a) for v, squares, a in ((x, s["xx"], s["x"]), (y, s["yy"], s["y"]))]
            flat = x.constant or y.constant or min(own) <= 0
            dcor = 0.0 if flat else math.sqrt(max(xy, 0.0) / math.sqrt(own[0] * own[1]))
        rows.append((names[i], names[j], n, dcor))
    return (df.sparkSession.createDataFrame(rows, "feature_1 string, feature_2 string, n long, dcor double")
            .withColumn("above_half", F.col("dcor") > 0.5).orderBy(F.desc_nulls_last("dcor"), "feature_1", "feature_2"))
