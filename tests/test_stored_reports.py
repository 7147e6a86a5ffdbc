"""Stored reports after every arrival, against plain SQL over the tables as they were then."""

import duckdb
import pytest
from pyspark.sql import functions as F

from spokewise.plans import stored_reports as stored
from spokewise.reference import reference_sql
from tests.compare import compare_rows

UPDATES = {"fact_sales": "append_sales_deliveries", "dim_customer_info": "upsert_customers",
           "dim_product_info": "upsert_products"}
REPORTS = ("customer_report", "product_report")
TOTAL_SALES = 6     # its place in the columns of both reports


def database(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, rows in tables.items():
        con.register(name, rows)
    return con


def full_reports(tables, until):
    """Both reports over the tables with all lines applied that arrived before or at ``until``."""
    con = database({**tables, "all_lines": tables["csv_lines"]})
    con.unregister("csv_lines")
    con.execute(f"CREATE TABLE csv_lines AS SELECT * FROM all_lines WHERE received_at <= TIMESTAMPTZ '{until}'")
    updated = database({name: con.sql(reference_sql(update)).to_arrow_table() for name, update in UPDATES.items()})
    return {name: updated.sql(reference_sql(name)).fetchall() for name in REPORTS}


def expected_changes(star, lines):
    tables = {name: df.toArrow() for name, df in zip((*UPDATES, "csv_lines"), (*star, lines))}
    before = full_reports(tables, "1900-01-01 00:00:00+00")
    out = []
    arrivals = "SELECT DISTINCT received_at, received_at::VARCHAR FROM csv_lines ORDER BY 1"
    for arrival, text in database(tables).sql(arrivals).fetchall():
        after = full_reports(tables, text)
        for name, rows in after.items():
            old, new = set(before[name]), set(rows)
            total = sum(r[TOTAL_SALES] or 0 for r in rows)
            out.append((name, arrival.replace(tzinfo=None), len(new - old), len(old - new), len(rows), total))
        before = after
    return out, before


def check(spark, db, star, lines, runs):
    changes, reports = expected_changes(star, lines)
    stored.start_reports(spark, db, *star)
    for part in runs:
        stored.refresh_reports(spark, db, part)
    columns = ["report_name", "received_at", "rows_added", "rows_removed", "row_count", "total_sales"]
    assert compare_rows(changes, stored.report_changes(spark, db).select(*columns).collect()) is None
    assert compare_rows(reports["customer_report"], stored.stored_customer_report(spark, db).collect()) is None
    assert compare_rows(reports["product_report"], stored.stored_product_report(spark, db).collect()) is None


def made_up_lines(spark):
    """Files made up for the test: customers 98 and 99 become known one by one, until no sale lacks its customer."""
    def file(name, hour, *lines):
        at = f"2024-01-01 {hour:02}:00:00"
        return [(f"incoming/{name}", n, line, at) for n, line in enumerate(("header", *lines), 1)]

    rows = [
        *file("dim_customer_info/a.csv", 1, "98,1,C98,Flo,Hill,,,,1980-05-05,", "1,101,C1,Ada,Stone,,,,1994-12-31,"),
        *file("fact_sales/b.csv", 2, "SO8,99,99,2013-07-01,,,5.00,1,5.00", "SO20,10,5,2013-09-01,,,7.50,2,3.75",
              "SO21,,,2010-01-01,,,1.00,1,1.00", "broken"),
        *file("fact_sales/c.csv", 3),
        *file("dim_customer_info/d.csv", 4, "99,2,C99,Gus,Lake,,,,,", "99,2,C99,Gus,Lane,,,,,", "7,7,C7,Ida,West,,,,,"),
        *file("dim_product_info/e.csv", 4, "10,,P10,Alpha,,Trikes,,,500.00,,"),
        *file("fact_sales/b.csv", 5, "SO8,99,99,2013-07-01,,,5.00,1,5.00"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at string").withColumn(
        "received_at", F.col("received_at").cast("timestamp"))


def test_sums_at_many_moments_need_few_rows_per_span(spark):
    # Made-up spans of moments; the last ones never end.
    spans = [(i * 7 % 90, i * 7 % 90 + 1 + i * 13 % 10, i + 1) for i in range(60)] + [(0, None, 100), (37, None, 200)]
    at = "timestamp_seconds({})".format
    moments = spark.range(100).selectExpr(
        f"{at('id')} AS since", f"IF(id < 99, {at('id + 1')}, NULL) AS until", "id AS number")
    rows = spark.createDataFrame(spans, "a long, b long, lines long").selectExpr(
        f"{at('a')} AS since", f"{at('b')} AS _known", "lines", "CAST(lines AS DECIMAL(38,2)) AS amount", "lines AS units",
        "date_from_unix_date(CAST(lines AS INT)) AS first_date", "date_from_unix_date(CAST(lines AS INT)) AS last_date",
        "1L AS items")
    got = stored._at_moments(rows, moments).selectExpr(
        "unix_seconds(since)", "lines", "items", "unix_date(first_date)", "unix_date(last_date)").collect()
    held = {m: [n for a, b, n in spans if a <= m and (b is None or m < b)] for m in range(100)}
    assert sorted(map(tuple, got)) == [(m, sum(n), len(n), min(n), max(n)) for m, n in held.items()]
    assert stored._stretches(rows.where("_known IS NULL"), moments).count() < 2 * 2 * stored.MOST_DOUBLINGS
