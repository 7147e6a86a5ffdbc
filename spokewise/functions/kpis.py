"""KPI expressions of the customer and product reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.dates import month_boundaries
from spokewise.functions.numeric import exact_ratio, round_half_up


def lifespan_months(first_order: Column, last_order: Column) -> Column:
    """Month boundaries between an entity's first and last sale."""
    return month_boundaries(first_order, last_order)


def recency_months(last_order: Column, as_of: Column) -> Column:
    """Month boundaries from the last sale to the reporting date."""
    return month_boundaries(last_order, as_of)


def average_order_value(total: Column, orders: Column) -> Column:
    """Revenue per order, half up to 6 places; NULL with no orders."""
    return round_half_up(F.try_divide(total.cast("decimal(38,2)"), orders.cast("decimal(20,0)")), 6)


def average_monthly_value(total: Column, lifespan: Column) -> Column:
    """Revenue when the lifespan is 0, else revenue per month of lifespan, half up to 6 places."""
    # Both branches are cast to the result type: a CASE over decimal(38,2)
    # and decimal(38,6) would otherwise settle on two places.
    per_month = round_half_up(
        F.try_divide(total.cast("decimal(38,2)"), lifespan.cast("decimal(10,0)")), 6)
    return F.when(lifespan == 0, total.cast("decimal(38,6)")).otherwise(per_month)


def orders_per_revenue(orders: Column, total: Column) -> Column:
    """0 when revenue is 0, else orders divided by revenue, half up to 12 places."""
    per_amount = exact_ratio(orders, total, 12, num_scale=0, den_scale=2)
    return F.when(total == 0, F.lit(0).cast("decimal(38,12)")).otherwise(per_amount)
