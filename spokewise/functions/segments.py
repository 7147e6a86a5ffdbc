"""Segment and label rules.

Branches are tested in the order written and the first match wins; a NULL
comparison never matches, so NULL inputs fall through to the last branch.
Ranges include both ends. The label texts are the warehouse's own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_level(current: Column, previous: Column) -> Column:
    """Compare a period with the previous one that had sales."""
    return (F.when(previous.isNull(), "No Prior Year")
            .when(current > previous, "Higher Than Prev")
            .when(current < previous, "Lower Than Prev")
            .otherwise("No Change"))


def average_level(current: Column, mean: Column) -> Column:
    """Compare a period with the entity's mean over its periods with sales."""
    return (F.when(current > mean, "Above Avg")
            .when(current < mean, "Below Avg")
            .otherwise("Avg"))


def customer_segment(lifespan: Column, spend: Column, months: int = 12,
                     vip_spend: int = 5000) -> Column:
    """VIP: long-standing and high spend; Regular: long-standing; otherwise New."""
    return (F.when((lifespan >= months) & (spend > vip_spend), "VIP")
            .when((lifespan >= months) & (spend <= vip_spend), "Regular")
            .otherwise("New"))


def cost_range(cost: Column) -> Column:
    """Band a unit cost; NULL cost lands in the last band."""
    return (F.when(cost < 100, "Below 100")
            .when(cost.between(100, 500), "100-500")
            .when(cost.between(500, 1000), "500-1000")
            .otherwise("Above 1000"))


def age_category(age: Column) -> Column:
    """Age bands with the warehouse report's edges.

    The first rule catches everything under 20, so ages 18 and 19 read
    ``Under 18``; 35 falls in ``25-34``; 65 and NULL read ``Older than 65``.
    """
    return (F.when(age < 20, "Under 18")
            .when(age.between(18, 24), "18-24")
            .when(age.between(25, 35), "25-34")
            .when(age.between(35, 49), "35-49")
            .when(age.between(50, 64), "50-64")
            .otherwise("Older than 65"))


def age_category_corrected(age: Column) -> Column:
    """Age bands starting at 18, 25, 35, 50 and 65; NULL age gives a NULL band."""
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 18, "Under 18")
            .when(age.between(18, 24), "18-24")
            .when(age.between(25, 34), "25-34")
            .when(age.between(35, 49), "35-49")
            .when(age.between(50, 64), "50-64")
            .otherwise("Older than 65"))


def performance_segment(total: Column, low: int = 10000, high: int = 50000) -> Column:
    """High above ``high``, Mid from ``low`` to ``high``, otherwise Low (NULL included)."""
    return (F.when(total > high, "High-Performers")
            .when(total.between(low, high), "Mid-Performers")
            .otherwise("Low-Performers"))
