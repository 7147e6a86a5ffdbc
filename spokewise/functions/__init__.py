"""Column expressions shared by the analyses: calendar arithmetic, segment
labels, KPI ratios and text formats. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the hot path."""

from spokewise.functions.dates import (as_of_date, month_boundaries, month_key, month_label,
                                       month_start, year_boundaries, year_start)
from spokewise.functions.kpis import (average_monthly_value, average_order_value,
                                      lifespan_months, orders_per_revenue, recency_months)
from spokewise.functions.numeric import exact_ratio, money, ratio, round_half_up
from spokewise.functions.segments import (age_category, age_category_corrected, average_level,
                                          change_level, cost_range, customer_segment,
                                          performance_segment)

__all__ = [
    "as_of_date", "month_boundaries", "month_key", "month_label", "month_start",
    "year_boundaries", "year_start", "average_monthly_value", "average_order_value",
    "lifespan_months", "orders_per_revenue", "recency_months", "exact_ratio", "money", "ratio",
    "round_half_up", "age_category", "age_category_corrected", "average_level",
    "change_level", "cost_range", "customer_segment", "performance_segment",
    
]
