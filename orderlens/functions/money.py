"""Exact money arithmetic on double columns holding currency amounts.

Amounts are stored as doubles rounded to the cent. Summing doubles directly
depends on the order rows arrive in, so sums are taken over whole cents as
64-bit integers (exact, order independent, and cheaper than decimal
aggregation) and converted back to currency once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str) -> Column:
    """Amount in whole cents as a long; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).cast("long")


def money_sum(col: Column | str) -> Column:
    """Exact sum of a currency column, as a double; 0 for an empty group."""
    return F.coalesce(F.sum(cents(col)), F.lit(0)).cast("double") / 100.0


FINE = 100_000
"""Parts of a currency unit in which capped amounts are summed; a fence lies at eighths of a cent."""


def fine_parts(col: Column | str) -> Column:
    """Amount in whole parts of ``1 / FINE`` as a long; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * FINE).cast("long")
