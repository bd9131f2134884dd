"""Deterministic ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, rint, when


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to double."""
    return call_function("div", dividend, divisor)


def stabilize_double(value: Column) -> Column:
    """Round a double to nine decimal places to remove noise caused by summation order.

    `F.round` would do the same through a decimal conversion, which is far more expensive.
    """
    return rint(value * 1e9) / 1e9


def rounded_ratio(numerator: str, denominator: str, places: int = 4) -> Column:
    """Return the ratio of two counts rounded half up, or null where the denominator is 0.

    Rounding uses integer arithmetic: as a double, 23/40 is slightly less than 0.575.
    """
    scale = 10**places
    num = col(numerator).cast("long")
    denom = col(denominator).cast("long")
    return when(
        denom != 0, integer_divide(num * (2 * scale) + denom, denom * 2) / scale
    )


def conversion_rates(
    view_col: str = "view_users",
    cart_col: str = "cart_users",
    purchase_col: str = "purchase_users",
) -> list[Column]:
    """Compute `view_to_cart_rate` and `cart_to_purchase_rate` from the three funnel counts."""
    return [
        rounded_ratio(cart_col, view_col).alias("view_to_cart_rate"),
        rounded_ratio(purchase_col, cart_col).alias("cart_to_purchase_rate"),
    ]
