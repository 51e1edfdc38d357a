"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exchanged in at most two decimals; running sums are kept in exact
# integer units of 1/10,000 so that prefix differences carry no rounding error.
MONEY_SCALE = 10_000


def to_units(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Money as an exact ``bigint`` count of ``1/scale`` units (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(float(scale))).cast("long")


def from_units(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Inverse of :func:`to_units`, as a double."""
    return col.cast("double") / F.lit(float(scale))


def money_sum(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of money values (NULL when there are none).

    Summing exact integer units makes the result independent of the order
    in which tasks combine their partial sums.
    """
    return from_units(F.sum(to_units(col, scale)), scale)


def money_avg(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Mean of money values from the exact sum (NULL when there are none)."""
    c = F.col(col) if isinstance(col, str) else col
    return money_sum(c, scale) / F.count(c)


def is_debit(amount: Column | str = "AMOUNT") -> Column:
    c = F.col(amount) if isinstance(amount, str) else amount
    return c < 0


def is_credit(amount: Column | str = "AMOUNT") -> Column:
    c = F.col(amount) if isinstance(amount, str) else amount
    return c > 0


def exact_equals(col: Column | str, value: str) -> Column:
    """Case- and blank-sensitive equality; NULL compares false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(value), F.lit(False))


def null_if_nan(col: Column | str) -> Column:
    """NaN becomes NULL so that statistics skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t p-value ``P(|T| >= |t|)`` with ``dof`` degrees of freedom.

    Uses the regularised incomplete beta function ``I_x(dof/2, 1/2)`` with
    ``x = dof / (dof + t^2)``, evaluated by the Commons Math library that
    ships with Spark.  An infinite ``t`` gives 0; NULL inputs give NULL.
    """
    x = dof.cast("double") / (dof.cast("double") + t * t)
    beta = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"), x, dof.cast("double") / F.lit(2.0), F.lit(0.5),
    ).cast("double")
    return (F.when(t.isNull() | dof.isNull() | F.isnan(t), F.lit(None).cast("double"))
            .when(F.abs(t) == F.lit(float("inf")), F.lit(0.0))
            .otherwise(beta))
