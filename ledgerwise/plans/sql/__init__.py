"""DuckDB statements that state what some reports return.

Each ``<report>.sql`` file computes the named report over views
``bank_customers``, ``bank_transactions`` and ``loan_offers``; the tests
compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Report name to statement, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
