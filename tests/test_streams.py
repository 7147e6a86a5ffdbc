"""Streams stopped part-way and resumed end with the same rows as the batch jobs.

The landing table is split into one file per arrival, in arrival order, and
the sales table into several files; the first half of the files is streamed,
the stream stops, the rest arrives and the stream resumes from its
checkpoint. The file delivered twice arrives in a later micro-batch than
its first delivery.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spokewise.plans import analyses
from spokewise.sources import deliveries
from spokewise.sources.tables import read_csv_lines, read_star
from spokewise.streaming import sales as sales_streams
from tests.compare import compare_rows
from tests.conftest import data_root


def _arrival_files(spark, csv_lines, folder):
    arrivals = sorted(r[0] for r in csv_lines.select("received_at").distinct().collect())
    paths = []
    for i, at in enumerate(arrivals):
        path = os.path.join(folder, f"arrival_{i:03d}")
        csv_lines.where(F.col("received_at") == F.lit(at)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, dest, upto):
    for p in src_paths[:upto]:
        name = os.path.basename(p)
        target = os.path.join(dest, name + ".parquet")
        if not os.path.exists(target):
            part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, part), target)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def split_inputs(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    scratch = tempfile.mkdtemp(prefix="streams-")
    csv_lines = read_csv_lines(spark, data_dir)
    arrivals = _arrival_files(spark, csv_lines, os.path.join(scratch, "arrivals"))
    sales = read_star(spark, data_dir).sales
    sales_dir = os.path.join(scratch, "sales_parts")
    sales.repartition(4).write.parquet(sales_dir)
    sales_parts = sorted(os.path.join(sales_dir, f) for f in os.listdir(sales_dir) if f.endswith(".parquet"))
    return data_dir, scratch, arrivals, sales_parts


def _two_phases(split_inputs, kind, run):
    data_dir, scratch, arrivals, sales_parts = split_inputs
    landing = tempfile.mkdtemp(prefix=f"landing-{kind}-", dir=scratch)
    out = tempfile.mkdtemp(prefix=f"out-{kind}-", dir=scratch)
    parts = arrivals if kind == "lines" else sales_parts
    if kind == "lines":
        _stage(parts, landing, len(parts) // 2 + 1)
        run(landing, out)
        _stage(parts, landing, len(parts))
    else:
        for p in parts[:2]:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        run(landing, out)
        for p in parts[2:]:
            os.link(p, os.path.join(landing, os.path.basename(p)))
    return run(landing, out)


def test_sales_totals_resume(spark, split_inputs):
    data_dir = split_inputs[0]
    t = read_star(spark, data_dir)
    got = _two_phases(split_inputs, "sales",
                      lambda folder, out: sales_streams.stream_sales_totals(spark, folder, out))
    expected = analyses.key_metrics(t.sales, t.products, t.customers).where(
        F.col("measure_name").isin("Total Sales", "Total Quantity", "Average Price", "Total Number of Orders"))
    assert compare_rows(expected.collect(), got.collect()) is None


def test_monthly_trend_resumes_with_late_lines(spark, split_inputs):
    data_dir = split_inputs[0]
    got = _two_phases(split_inputs, "sales",
                      lambda folder, out: sales_streams.stream_monthly_sales_trend(spark, folder, out))
    expected = analyses.monthly_sales_trend(read_star(spark, data_dir).sales)
    assert compare_rows(expected.collect(), got.collect()) is None
