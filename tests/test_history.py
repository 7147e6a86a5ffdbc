"""Customer version history against a brute-force ordering, with one key holding most versions.

Customers and deliveries are made up for the tests.
"""

import datetime as dt

from spokewise.schemas import CSV_LINES, CUSTOMERS
from spokewise.sources.warehouse import country_moves, customer_versions

HEADER = ("customer_key,customer_id,customer_number,first_name,last_name,country,"
          "marital_status,gender,birthdate,create_date")
T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
T1 = dt.datetime(2024, 3, 2, 9, 0, 0)
T2 = dt.datetime(2024, 3, 3, 9, 0, 0)
B = dt.date(1990, 1, 1)
C = dt.date(2020, 1, 1)


def _table_rows():
    rows = [(1, 1, "CU1", f"N{i:03d}", "Hot", "XYW"[i % 3], "Single", "Male", B, C) for i in range(400)]
    rows += [(1, 1, "CU1", "N007", "Hot", "X", "Single", "Male", B, C)]          # exact repeat
    rows += [(1, 1, "CU1", None, "Hot", "X", "Single", "Male", B, C)]            # NULL value
    rows += [(k, k, f"CU{k}", "A", "B", "Y", "Married", "Female", B, C) for k in range(2, 40)]
    rows += [(5, 5, "CU5", "A2", "B", "Y", "Married", "Female", B, C)]
    return rows


def _deliveries():
    def line(key, first):
        return f"{key},{key},CU{key},{first},Hot,X,Single,Male,1990-01-01,2020-01-01"
    files = [("incoming/dim_customer_info/a.csv", T0, [HEADER, line(1, "Z1"), line(2, "Z2")]),
             # Same values as the version before it: not a new version.
             ("incoming/dim_customer_info/b.csv", T1, [HEADER, line(1, "Z1")]),
             ("incoming/dim_customer_info/c.csv", T2, [HEADER, line(1, "Z3"), line(1, "Z4"),
                                                       line(2, "Z5").replace(",Hot,X,", ",Hot,W,")]),
             # A second arrival of a file counts from its first arrival only.
             ("incoming/dim_customer_info/a.csv", T2, [HEADER, line(1, "LATE")])]
    return [(name, i, text, at) for name, at, lines in files for i, text in enumerate(lines, start=1)]


def _value_key(values):
    return tuple((v is not None, v) for v in values)


def _ordered_versions(table_rows, delivered):
    """Each key's kept versions in order, as (valid_from, values) pairs."""
    versions = [(dt.datetime(1900, 1, 1), 0, -1, r) for r in set(table_rows)]
    first_arrival = {}
    for name, _, _, at in delivered:
        first_arrival[name] = min(at, first_arrival.get(name, at))
    for name, line_no, text, at in delivered:
        if line_no == 1 or at != first_arrival[name]:
            continue
        f = text.split(",")
        values = (int(f[0]), int(f[1]), f[2], f[3], f[4], f[5], f[6], f[7], B, C)
        versions.append((at, 1, line_no, values))
    ordered_by_key = {}
    for key in {v[3][0] for v in versions}:
        ordered = sorted((v for v in versions if v[3][0] == key),
                         key=lambda v: (v[0], v[1], v[2], _value_key(v[3])))
        ordered_by_key[key] = [(v[0], v[3]) for i, v in enumerate(ordered)
                               if i == 0 or ordered[i - 1][3] != v[3]]
    return ordered_by_key


def _expected(table_rows, delivered):
    out = []
    for kept in _ordered_versions(table_rows, delivered).values():
        for i, (valid_from, values) in enumerate(kept):
            valid_to = kept[i + 1][0] if i + 1 < len(kept) else None
            out.append(values + (valid_from, valid_to, valid_to is None))
    return sorted(out, key=_value_key)


def test_versions_match_brute_force_with_a_hot_key(spark):
    table_rows = _table_rows()
    delivered = _deliveries()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = customer_versions(spark.createDataFrame(table_rows, CUSTOMERS),
                                spark.createDataFrame(delivered, CSV_LINES)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = _expected(table_rows, delivered)
    assert sorted((tuple(r) for r in got), key=_value_key) == expected
    current = [r for r in got if r.customer_key == 1 and r.is_current]
    assert [r.first_name for r in current] == ["Z4"]


def test_country_moves_follow_the_versions(spark):
    # Made-up moves: key 1 goes X -> Y -> X through deliveries, key 2 X -> NULL.
    def line(key, country, first="A"):
        return f"{key},{key},CU{key},{first},B,{country},Single,Male,1990-01-01,2020-01-01"
    table_rows = [(1, 1, "CU1", "A", "B", "X", "Single", "Male", B, C),
                  (2, 2, "CU2", "A", "B", "X", "Single", "Male", B, C),
                  (3, 3, "CU3", "A", "B", "Z", "Single", "Male", B, C)]
    files = [("incoming/dim_customer_info/a.csv", T0, [HEADER, line(1, "Y"), line(2, ""), line(3, "Z", "N")]),
             ("incoming/dim_customer_info/b.csv", T1, [HEADER, line(1, "X")])]
    delivered = [(name, i, text, at) for name, at, lines in files for i, text in enumerate(lines, start=1)]
    got = country_moves(spark.createDataFrame(table_rows, CUSTOMERS),
                        spark.createDataFrame(delivered, CSV_LINES)).collect()
    rows = sorted(((r.from_country, r.to_country, r.moves, r.customers, r.first_moved_at, r.last_moved_at)
                   for r in got), key=lambda r: (str(r[0]), str(r[1])))
    assert rows == [("X", None, 1, 1, T0, T0), ("X", "Y", 1, 1, T0, T0), ("Y", "X", 1, 1, T1, T1)]


def test_country_moves_match_brute_force_with_a_hot_key(spark):
    table_rows = _table_rows()
    delivered = _deliveries()
    expected = {}
    for kept in _ordered_versions(table_rows, delivered).values():
        for (_, prev), (at, cur) in zip(kept, kept[1:]):
            if prev[5] != cur[5]:
                cell = expected.setdefault((prev[5], cur[5]), [0, set(), at, at])
                cell[0] += 1
                cell[1].add(cur[0])
                cell[2], cell[3] = min(cell[2], at), max(cell[3], at)
    assert len(expected) >= 4
    got = country_moves(spark.createDataFrame(table_rows, CUSTOMERS),
                        spark.createDataFrame(delivered, CSV_LINES)).collect()
    assert {(r.from_country, r.to_country): (r.moves, r.customers, r.first_moved_at, r.last_moved_at)
            for r in got} == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()}

