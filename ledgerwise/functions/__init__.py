"""Reusable column expressions."""

from ledgerwise.functions.exprs import (
    MONEY_SCALE, exact_equals, from_units, is_credit, is_debit, money_avg, money_sum, null_if_nan,
    student_t_two_sided_p, to_units,
)

__all__ = [
    "MONEY_SCALE", "exact_equals", "from_units", "is_credit", "is_debit", "money_avg", "money_sum",
    "null_if_nan", "student_t_two_sided_p", "to_units",
]
