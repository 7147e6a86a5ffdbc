"""Exact decimal arithmetic helpers.

Money stays in decimals end to end. Ratios are rounded half up. Spark's
decimal division rounds half up from the exact quotient to the result
type's scale, so a ratio whose result type carries exactly or more than the
wanted places needs one ``round`` only to drop extra places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column) -> Column:
    """A summed amount as ``decimal(38,2)``."""
    return c.cast("decimal(38,2)")


def round_half_up(c: Column, places: int) -> Column:
    """Round half up and fix the type to ``decimal(38, places)``."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """``numerator / denominator`` rounded half up to ``places``.

    NULL when the denominator is 0 or NULL. Both operands are made decimal
    first, so integer counts never divide in floating point.
    """
    return round_half_up(
        F.try_divide(numerator.cast("decimal(38,2)"), denominator.cast("decimal(38,2)")), places)


def exact_ratio(numerator: Column, denominator: Column, places: int,
                num_scale: int = 2, den_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half up to ``places``, rounded only once.

    ``num_scale`` and ``den_scale`` are the decimal places the operands carry
    (2 for money, 0 for counts). The quotient is computed on the unscaled
    integers with integer division, so it is rounded once from the exact
    value; a decimal division would first round to its own result scale.
    Returns ``decimal(38, places)``, NULL when the denominator is 0 or NULL.
    """
    shift = places + den_scale - num_scale
    a = (numerator * (10 ** num_scale)).cast("decimal(38,0)")
    b = (denominator * (10 ** den_scale)).cast("decimal(38,0)")
    if shift >= 0:
        a = a * (10 ** shift)
    else:
        b = b * (10 ** -shift)
    b = F.when(b != 0, b)
    # round_half_up(|a| / |b|) == (2 * |a| + |b|) div (2 * |b|)
    magnitude = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    unit = F.lit("1" if places == 0 else "0." + "0" * (places - 1) + "1").cast(
        f"decimal({places + 1},{places})")
    # The whole-number quotient has 19 digits at most; a wider type would cost decimal places.
    return (signed.cast("decimal(20,0)") * unit).cast(f"decimal(38,{places})")


def percent_hundredths(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half up to 2 places, as ``decimal(38,2)``."""
    return exact_ratio(part * 100, whole, 2, num_scale=2, den_scale=2)
