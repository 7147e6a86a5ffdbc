"""Time to the next order, against values worked out by hand and the SQL statement."""

import pytest

from spokewise.plans.forecasts import time_to_next_order
from spokewise.reference import reference_sql
from spokewise.schemas import SALES
from spokewise.sources.tables import read_star
from tests.compare import compare_rows, duckdb_rows
from tests.fixtures import d


def sales(spark, *lines):
    return spark.createDataFrame([("SO", 1, customer, d(day), None, None, None, 1, None) for customer, day in lines], SALES)


def test_open_waits_count_until_the_latest_order_day(spark):
    # Waits: customer 1 has 2 and 5 days, then 3 open; customer 2 has 2, then 4 open; customer 3 has 0 open.
    found = time_to_next_order(sales(
        spark, (1, "2024-01-01"), (1, "2024-01-03"), (1, "2024-01-03"), (1, "2024-01-08"), (2, "2024-01-05"),
        (2, "2024-01-07"), (3, "2024-01-11"), (None, "2024-01-11"), (1, None))).orderBy("days").collect()
    assert [tuple(r)[:3] for r in found] == [(2, 5, 2), (5, 1, 1)]
    assert [r.share_waiting for r in found] == pytest.approx([0.6, 0.0])


def test_nobody_returns(spark):
    assert time_to_next_order(sales(spark, (1, "2024-01-01"), (2, "2024-01-05"))).count() == 0
    assert time_to_next_order(spark.createDataFrame([], SALES)).count() == 0


def test_equals_sql(spark, sf0001):
    _, expected = duckdb_rows(reference_sql("time_to_next_order"), sf0001)
    assert compare_rows(expected, time_to_next_order(read_star(spark, sf0001).sales).collect()) is None
