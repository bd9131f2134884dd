"""Expressions that sum monetary amounts in whole cents.

Floating-point sums depend on row order, so equal spends could rank differently between runs.
Prices have at most two decimal places, so summing them in cents is exact.

Cents are stored as doubles, which sum exactly up to 90 trillion currency units. An outlier price
beyond that only loses precision in its own group instead of failing the job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def to_cents(col_name: str) -> Column:
    """Convert an amount column to whole cents."""
    return rint(col(col_name) * 100)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def purchase_cents() -> Column:
    """Sum a group's purchase prices in cents, returning 0 if there are no purchases."""
    price_cents = when(col("event_type") == "purchase", to_cents("price"))
    return coalesce(F.sum(price_cents), lit(0))


def purchase_amt() -> Column:
    """Return the `purchase_cents` aggregate in currency units, aliased to `purchase_amt`."""
    return from_cents(purchase_cents()).alias("purchase_amt")


def sum_amount(col_name: str = "purchase_amt") -> Column:
    """Return the exact sum of an amount column, aliased to the column's name."""
    return from_cents(F.sum(to_cents(col_name))).alias(col_name)
