"""Validation of delivered CSV lines, on lines built here (all values made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from spokewise.schemas import CSV_LINES
from spokewise.sources import deliveries

SALES_HEADER = "ORDER_NUMBER,Product_Key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
T1 = dt.datetime(2024, 1, 1, 11, 0, 0)


def _lines(spark, files):
    rows = []
    for name, at, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, at))
    return spark.createDataFrame(rows, CSV_LINES)


def test_sales_line_rules(spark):
    good = [
        "SO1,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,255,10.50",
        "SO2, 7 ,8, 2024-02-29 ,,,0.00,0,0.00\r",
        "SO3,,,,,,,,",
        "SO1,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,255,10.50",
    ]
    bad = [
        "SO4,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,256,10.50",
        "SO5,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,-1,10.50",
        "SO6,1,2,2023-02-29,2024-01-06,2024-01-10,10.50,1,10.50",
        "SO7,1,2,2024-01-05,2024-01-06,2024-01-10,10.505,1,10.50",
        "SO8,1,2,2024-01-05,2024-01-06,2024-01-10,1e3,1,10.50",
        "SO9,NULL,2,2024-01-05,2024-01-06,2024-01-10,10.50,1,10.50",
        'SO10,"1",2,2024-01-05,2024-01-06,2024-01-10,10.50,1,10.50',
        "SO11,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,1",
        "SO12,1,2,2024-01-05,2024-01-06,2024-01-10,10.50,1,10.50,x",
        "S" * 51 + ",1,2,2024-01-05,2024-01-06,2024-01-10,10.50,1,10.50",
        "SO13,1,2,2024-01-05,2024-01-06,2024-01-10,123456789012.00,1,10.50",
    ]
    files = [("incoming/fact_sales/a.csv", T0, [SALES_HEADER] + good + bad),
             ("incoming/fact_sales/a.csv", T1, [SALES_HEADER] + good + bad),
             ("incoming/fact_sales/header_only.csv", T0, [SALES_HEADER])]
    lines = _lines(spark, files)
    valid = deliveries.valid_rows(lines, "fact_sales").orderBy("source_line").collect()
    assert [r.order_number for r in valid] == ["SO1", "SO2", "SO3", "SO1"]
    assert valid[2].product_key is None and valid[2].sales_amount is None
    assert valid[0].quantity == 255
    assert (valid[1].product_key, valid[1].order_date, valid[1].shipping_date) == (7, dt.date(2024, 2, 29), None)
    rejected = deliveries.quarantine(lines).collect()
    assert sorted(r.line.split(",")[0][:4] for r in rejected) == sorted(x.split(",")[0][:4] for x in bad)
    assert all(r.target_table == "fact_sales" and r.reason for r in rejected)


def test_text_keeps_blanks_and_null_text(spark):
    header = "customer_key,customer_id,customer_number,first_name,last_name,country,marital_status,gender,birthdate,create_date"
    lines = _lines(spark, [("incoming/dim_customer_info/c.csv", T0, [
        header,
        "1,2,CU1,  Åsa ,NULL,n/a,Single,n/a,1990-01-01,2020-01-01",
        '2,3,CU2,"Lee, Jr.",X,Y,Single,Male,1990-01-01,2020-01-01',
        "3,NULL,CU3,A,B,C,Single,Male,1990-01-01,2020-01-01",
    ])])
    valid = deliveries.valid_rows(lines, "dim_customer_info").collect()
    assert [(r.first_name, r.last_name) for r in valid] == [("  Åsa ", "NULL")]
    assert deliveries.quarantine(lines).count() == 2


def test_every_data_line_lands_once(spark):
    lines = _lines(spark, [("incoming/fact_sales/a.csv", T0, [SALES_HEADER, "x", "SO1,1,1,,,,1.00,1,1.00"]),
                           ("incoming/fact_sales/a.csv", T1, [SALES_HEADER, "x", "SO1,1,1,,,,1.00,1,1.00"])])
    valid = deliveries.valid_rows(lines, "fact_sales").count()
    rejected = deliveries.quarantine(lines).count()
    assert (valid, rejected) == (1, 1)
    audit = {r.received_at: r for r in deliveries.audit_arrivals(lines).collect()}
    assert audit[T1].repeat_delivery and not audit[T0].repeat_delivery
    assert (audit[T1].data_lines, audit[T1].valid_lines, audit[T1].rejected_lines) == (2, 1, 1)
    assert lines.where(F.col("line_no") == 1).count() == 2


def test_delivery_lag_per_file(spark):
    # Made-up deliveries: file a arrives twice (the later copy is ignored), with
    # an undated and an invalid line; file b has one same-day line.
    a_lines = [SALES_HEADER,
               "SO1,1,2,2023-12-31,,,1.00,1,1.00",
               "SO2,1,2,2023-12-22,,,1.00,1,1.00",
               "SO3,1,2,2023-11-02,,,1.00,1,1.00",
               "SO4,,,,,,,,",
               "not,a,sales,line"]
    files = [("incoming/fact_sales/a.csv", T0, a_lines),
             ("incoming/fact_sales/a.csv", T1, [SALES_HEADER, "SO9,1,2,2020-01-01,,,1.00,1,1.00"]),
             ("incoming/fact_sales/b.csv", T1, [SALES_HEADER, "SO5,1,2,2024-01-01,,,1.00,1,1.00"]),
             ("incoming/dim_customer_info/c.csv", T1, ["header", "1,1,C1,A,B,X,M,F,1990-01-01,2020-01-01"])]
    got = {r.source_file: r for r in deliveries.delivery_lag(_lines(spark, files)).collect()}
    assert set(got) == {"incoming/fact_sales/a.csv", "incoming/fact_sales/b.csv"}
    a, b = got["incoming/fact_sales/a.csv"], got["incoming/fact_sales/b.csv"]
    assert (a.dated_lines, a.min_lag_days, a.median_lag_days, a.max_lag_days) == (3, 1, 10, 60)
    assert abs(a.mean_lag_days - 71 / 3) < 1e-9 and a.received_at == T0
    assert (b.dated_lines, b.min_lag_days, b.median_lag_days, b.max_lag_days, b.mean_lag_days) == (1, 0, 0, 0, 0.0)
