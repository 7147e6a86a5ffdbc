"""Only one carriage return belongs to a delivered line's end; the lines are made up."""

import datetime as dt

from spokewise.schemas import CSV_LINES
from spokewise.sources.deliveries import check_lines


def test_only_one_carriage_return_is_removed(spark):
    at = dt.datetime(2024, 3, 1)
    ends = ["", "\r", "\r\r"]
    rows = [("incoming/fact_sales/a.csv", i, "SO1,1,1,2024-01-01,,,10.00,1," + end, at) for i, end in enumerate(ends, 2)]
    checked = check_lines(spark.createDataFrame(rows, CSV_LINES), "fact_sales").collect()
    assert {r["source_line"]: r["reason"] for r in checked} == {2: None, 3: None, 4: "not a decimal(12,2): price"}
