"""Carrying values forward against a plain loop, with one key on most rows."""

import random

from spokewise.operators.sequence import with_latest


def test_latest_value_equals_a_loop(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1] * 8 + [2, 3, None]), at, rng.choice([None] * 30 + [at * 10])) for at in range(3000)]
    latest, expected = {}, {}
    for key, at, value in rows:
        if value is not None:
            latest[key] = value
        expected[at] = latest.get(key) if key is not None else None
    table = spark.createDataFrame(rows, "k int, at int, price int").repartition(7)
    found = with_latest(table, ["k", "at"], "k", "price", "latest")
    assert found.columns == ["k", "at", "price", "latest"]
    assert {r["at"]: r["latest"] for r in found.collect()} == expected
    assert with_latest(table.limit(0), ["k", "at"], "k", "price", "latest").count() == 0
