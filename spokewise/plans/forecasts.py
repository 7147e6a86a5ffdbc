"""Looking ahead: category revenue for the coming year, and who is likely to order again.

Sales are reduced to one row per category and month, or per customer, before
anything is fitted, so the fits work on small tables however many lines there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import month_boundaries, month_start
from spokewise.operators.joins import dated
from spokewise.plans.categories import monthly_category_trend
from spokewise.session import work_dir

YEARS_OF_SEASON = 3            # whole years that the month shares are averaged over


def _seasons(monthly: DataFrame, ends: list[dt.date], first: dt.date) -> DataFrame:
    """For each history end: every following month's factor on a category's last twelve months.

    The factor is the calendar month's share of a year's revenue, averaged over
    up to ``YEARS_OF_SEASON`` whole years and over all categories (one category's
    months alone are too noisy), times the damped growth of the last year.
    """
    months = [(e.year - first.year) * 12 + e.month - first.month + 1 for e in ends]
    cuts = F.explode(F.array(*[
        F.struct(F.lit(end).alias("history_end"), F.lit(min(YEARS_OF_SEASON, max(1, n // 12))).alias("years"))
        for end, n in zip(ends, months)]))
    age = month_boundaries(F.col("order_month"), F.col("history_end"))
    placed = (monthly.groupBy("order_month").agg(F.sum("total_sales").cast("double").alias("revenue"))
              .select("*", cuts.alias("cut")).select("order_month", "revenue", "cut.*")
              .where(age.between(0, F.col("years") * 12 - 1))
              .withColumn("year_back", F.floor(age / 12)).withColumn("step", (12 - age % 12).cast("int")))
    every = Window.partitionBy("history_end")
    latest, before = (F.sum(F.when(F.col("year_back") == y, F.col("revenue"))).over(every) for y in (0, 1))
    growth = F.coalesce(F.try_divide(latest, before), F.lit(1.0))
    share = F.try_divide("revenue", F.sum("revenue").over(Window.partitionBy("history_end", "year_back")))
    return (placed.withColumn("share", share / F.col("years"))
            .withColumn("growth", F.sqrt(F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0))))
            .groupBy("history_end", "step").agg((F.sum("share") * F.max("growth")).alias("factor")))


def category_sales_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category: a forecast of the last twelve months as a test, and of the next twelve.

    The forecasts of the last twelve months use only sales from before them;
    those of the months ahead use all sales. A category's revenue of the last
    known year is spread over the months by ``_seasons``. Without dated sales
    there are no rows.
    """
    work_dir(sales.sparkSession)
    monthly = monthly_category_trend(sales, products).select("category", "order_month", "total_sales").checkpoint()
    first, last = monthly.agg(F.min("order_month"), F.max("order_month")).first()
    last = last or dt.date(1970, 1, 1)
    year_before = last.replace(year=last.year - 1)
    seasons = _seasons(monthly, [year_before, last], first or last)
    ahead = month_boundaries(F.col("history_end"), F.col("order_month"))

    def last_year(end: dt.date) -> Column:
        age = month_boundaries(F.col("order_month"), F.lit(end))
        return F.struct(F.lit(end).alias("history_end"),
                        F.coalesce(F.sum(F.when(age.between(0, 11), F.col("total_sales"))), F.lit(0))
                        .cast("double").alias("level"))

    grid = (monthly.groupBy("category").agg(F.array(last_year(year_before), last_year(last)).alias("ends"))
            .select("category", F.explode("ends").alias("end")).select("category", "end.*")
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("step"))
            .join(seasons, ["history_end", "step"], "left")
            .select("category", F.add_months("history_end", F.col("step")).alias("order_month"),
                    F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
                    .alias("forecast_sales")))
    known = monthly.select(F.col("category").alias("_category"), F.col("order_month").alias("_month"), "total_sales")
    actual = F.when(F.col("order_month") <= F.lit(last), F.coalesce("total_sales", F.lit(0)))
    return (grid.join(known, F.col("category").eqNullSafe(F.col("_category"))
                      & (F.col("order_month") == F.col("_month")), "left")
            .select("category", "order_month", "forecast_sales", actual.cast("decimal(38,2)").alias("actual_sales")))


PROPENSITY_MONTHS = 6


def _buying_habits(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with sales up to ``as_of``: what the propensity model looks at."""
    day = F.lit(as_of)
    days = (dated(sales).where(F.col("customer_key").isNotNull() & (F.col("order_date") <= day))
            .groupBy("customer_key", "order_date").agg(F.sum("sales_amount").cast("double").alias("amount")))
    recent = F.sum(F.when(F.col("order_date") > F.add_months(day, -12), 1.0).otherwise(0.0))
    return days.groupBy("customer_key").agg(
        F.log1p(F.datediff(day, F.max("order_date"))).alias("since_last"),
        F.log1p(F.datediff(day, F.min("order_date"))).alias("since_first"),
        F.log1p(F.count(F.lit(1))).alias("order_days"),
        F.log1p(recent).alias("recent_days"),
        F.log1p(F.greatest(F.coalesce(F.sum("amount"), F.lit(0.0)), F.lit(0.0))).alias("spend"))


HABITS = ["since_last", "since_first", "order_days", "recent_days", "spend"]


def _bought_after(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with a dated line in the ``PROPENSITY_MONTHS`` months after ``as_of``."""
    day = F.lit(as_of)
    return (dated(sales).where((F.col("order_date") > day)
                               & (F.col("order_date") <= F.add_months(day, PROPENSITY_MONTHS)))
            .select("customer_key").where(F.col("customer_key").isNotNull())
            .distinct().withColumn("bought", F.lit(True)))


def repurchase_propensity(sales: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """How likely each customer is to order again within six months of ``as_of``, from 0 to 1.

    ``as_of`` defaults to six months before the latest order. A logistic
    regression learns from the customers as they stood six and twelve months
    before ``as_of`` whether they bought in the six months that followed, so no later sale
    takes part. ``bought_again`` tells what really happened, NULL while the
    six months are not over. With nothing to learn from (all or none bought)
    every customer gets the share that did.
    """
    latest, earlier = sales.select(F.max("order_date"), F.add_months(F.max("order_date"), -PROPENSITY_MONTHS)).first()
    day = dt.date.fromisoformat(str(as_of or earlier or dt.date(1970, 1, 1)))
    ends, half_year, year = sales.sparkSession.range(1).select(
        *[F.add_months(F.lit(day), n) for n in (PROPENSITY_MONTHS, -PROPENSITY_MONTHS, -2 * PROPENSITY_MONTHS)]).first()

    work_dir(sales.sparkSession)
    past = None
    for start in (half_year, year):
        seen = (_buying_habits(sales, start).join(_bought_after(sales, start), "customer_key", "left")
                .withColumn("label", F.when(F.col("bought"), 1.0).otherwise(0.0)))
        past = seen if past is None else past.unionByName(seen)
    vector = VectorAssembler(inputCols=HABITS, outputCol="habits")
    past = vector.transform(past.checkpoint()).select("habits", "label")
    now = vector.transform(_buying_habits(sales, day))
    rate = past.agg(F.avg("label")).first()[0]
    if rate in (None, 0.0, 1.0):
        scored = now.withColumn("score", F.lit(rate or 0.0))
    else:
        model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(past)
        scored = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    over = latest is not None and ends <= latest
    bought = F.coalesce("bought", F.lit(False)) if over else F.lit(None).cast("boolean")
    return (scored.join(_bought_after(sales, day), "customer_key", "left")
            .select("customer_key", "score", bought.alias("bought_again")))


def time_to_next_order(sales: DataFrame) -> DataFrame:
    """How long customers take to order again, counting those who have not returned yet.

    Every day on which a customer ordered starts a wait. It ends on the customer's next
    order day, or is still open on the latest order day of all sales. Leaving open
    waits out would make customers look faster than they are, so the share still
    waiting is estimated after Kaplan and Meier: every number of days multiplies it by the
    part of the waits of at least that length that did not end then.

    A customer has at most one row per day once lines are reduced, so no window
    holds more than the days of the table. Sales without a customer or a date are
    ignored, but for the latest order day.
    """
    last_day = sales.agg(F.max("order_date")).first()[0]
    days = sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL").select("customer_key", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    waits = (days.withColumn("next_date", following)
             .groupBy(F.datediff(F.coalesce("next_date", F.lit(last_day).cast("date")), "order_date").alias("days"))
             .agg(F.count(F.lit(1)).alias("waits"), F.count("next_date").alias("returned")))
    # One row per number of days from here on.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (waits.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
            .select("days", "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("share_waiting")))
