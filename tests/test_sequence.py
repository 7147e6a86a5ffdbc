"""Positions along one order over the whole table, and previous/next rows found by position.

Rows are made up for the tests: one key holds a third of them, values repeat and some are NULL.
"""

import random

from pyspark.sql import functions as F

from spokewise.operators.sequence import with_neighbour, with_position, with_running_sum


def _rows():
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"K{rng.randint(0, 200)}"
        rows.append((key, rng.randint(0, 50), rng.choice([None, 1, 2])))
    return rows


def _sort_key(row):
    key, t, v = row
    return (key, t, v is not None, v if v is not None else 0)


def test_positions_count_every_row_once_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(7)
    # Keep the sort's partitions apart so offsets across partitions are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed_df = with_position(df, ["k", "t", F.asc_nulls_first("v")], "pos")
        placed = placed_df.collect()
        hot_parts = (placed_df.where(F.col("k") == "HOT")
                     .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.pos for r in placed) == list(range(len(rows)))
    in_order = [(r.k, r.t, r.v) for r in sorted(placed, key=lambda r: r.pos)]
    assert [_sort_key(r) for r in in_order] == sorted(_sort_key(r) for r in rows)
    assert hot_parts > 1


def test_neighbours_match_the_sorted_list(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v int")
    placed = with_position(df, ["k", "t", F.asc_nulls_first("v")], "pos")
    both = with_neighbour(with_neighbour(placed, "pos", {"k": "prev_k", "t": "prev_t"}, -1),
                          "pos", {"k": "next_k"}, 1).collect()
    by_pos = {r.pos: r for r in both}
    n = len(rows)
    for p, r in by_pos.items():
        before = by_pos.get(p - 1)
        after = by_pos.get(p + 1)
        assert (r.prev_k, r.prev_t) == ((before.k, before.t) if before else (None, None))
        assert r.next_k == (after.k if after else None)
    assert by_pos[0].prev_k is None and by_pos[n - 1].next_k is None


def test_running_sum_matches_a_sorted_prefix_sum(spark):
    rng = random.Random(5)
    # Made-up amounts with repeats, negatives and NULLs; the id makes the order total.
    rows = [(i, rng.choice([None, -3, 0, 1, 2, 2, 7, 40])) for i in range(2500)]
    df = spark.createDataFrame(rows, "id int, amount int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.running for r in
               with_running_sum(df, [F.desc_nulls_last("amount"), "id"], "amount", "running").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected, total = {}, 0
    for i, a in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])):
        total += a or 0
        expected[i] = total
    assert got == expected


def test_running_sum_is_null_only_before_the_first_value(spark):
    # Made-up rows: NULLs sort first and fill whole sort partitions, then values follow.
    rows = [(i, None) for i in range(600)] + [(600 + i, 1) for i in range(600)] + \
           [(1200 + i, None) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, amount int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.running for r in
               with_running_sum(df, ["id"], "amount", "running").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all(got[i] is None for i in range(600))
    assert [got[600 + i] for i in range(600)] == list(range(1, 601))
    assert all(got[1200 + i] == 600 for i in range(600))

