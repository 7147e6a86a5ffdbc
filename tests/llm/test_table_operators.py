"""Embedding, URL, shard and component operators against brute-force versions, on rows made up here."""

import random

import numpy as np
from pyspark.sql import functions as F

from spokewise.llm import vectors as meetings
from spokewise.llm.components import connected_components
from spokewise.llm.embedding_dedup import near_duplicate_vectors
from spokewise.llm.hilbert_shards import hilbert_index, hilbert_shards
from spokewise.llm.nearest import nearest_neighbours
from spokewise.llm.url_filter import judge_urls

VECTORS = "vec_id long, embedding array<float>, label int, rank string"      # the last clashes with a result


def vectors(spark, n=600, dims=16):
    """Clusters of near copies, exact copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, dims))
    rows = [(i, (centres[i % 60] + rng.normal(size=dims) * 0.15).astype(np.float32).tolist(), i % 3, "x")
            for i in range(n)]
    rows += [(n + i, rows[0][1], 0, "x") for i in range(30)]
    odd = [None, [0.0] * dims, [float("nan")] * dims, [None] * dims, [1.0], []]
    return spark.createDataFrame(rows + [(2000 + i, v, 0, "x") for i, v in enumerate(odd)]
                                 + [(3000, rows[0][1], None, "x")], VECTORS), rows


def test_linked_embeddings_equal_brute_force(spark):
    table, rows = vectors(spark)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    units = np.array([r[1] for r in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = (units @ units.T >= 0.93) & (labels[:, None] == labels[None])
    group = ids.copy()
    for _ in range(20):
        group = np.where(close, group[None], 1 << 40).min(1)
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + 7
    links = np.array([found[i]["n_links"] for i in ids])
    true = close.sum(1) - 1
    assert (links <= true).all() and links.sum() >= 0.98 * true.sum()
    assert np.mean([found[i]["component_id"] == g for i, g in zip(ids.tolist(), group)]) > 0.98
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (*range(2000, 2006), 3000))


def test_nearest_neighbours_find_what_brute_force_finds(spark):
    table, rows = vectors(spark)
    rows = rows + [(3000, rows[0][1], None, "x")]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    repeated = table.unionByName(table.filter("vec_id in (100, 160, 200)"))
    found = nearest_neighbours(repeated, F.col("vec_id") % 100 == 0, neighbours=10).collect()
    hits = 0
    for query in {r["query_id"] for r in found}:
        away = np.sqrt(((points - points[ids == query]) ** 2).sum(1))
        away[ids == query] = np.inf
        best = ids[np.lexsort((ids, away))[:10]]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - away[ids == r["vec_id"]][0]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len({r["query_id"] for r in found})
    few = nearest_neighbours(table.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]


def test_empty_vector_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_neighbours(empty, F.lit(True)).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, n) for n in range(2, 50)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = dict.fromkeys(chain, 100) | dict.fromkeys(range(1, 50), 1) | {500: 500, 501: 500}
    assert sorted((r["node"], r["component_id"]) for r in found) == sorted(wanted.items())


def test_hilbert_curve_moves_one_step_at_a_time(spark):
    cells = spark.range(512).select((F.col("id") % 8).alias("x"), (F.floor(F.col("id") / 8) % 8).alias("y"),
                                    F.floor(F.col("id") / 64).alias("z"))
    order = [(r["x"], r["y"], r["z"]) for r in cells.orderBy(hilbert_index([F.col(c) for c in "xyz"], 3)).collect()]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(order, order[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 17 == 0 else "ä" * (i % 50), None if i % 11 == 0 else "en", f"s{i % 7}", 1)
            for i in range(333)] + [(5, "twice", "en", "s1", 1)] * 2
    found = hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int"),
                           10).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == len(rows) and sorted(map(len, slots.values())) == [33] * 5 + [34] * 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert next(r["size"] for r in found if r["doc_id"] == 3) == 16 + 6
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert hilbert_shards(empty, 10).count() == 0


def test_urls_follow_the_longest_rule_and_then_their_template(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("shop.net", "/ads/", "block")]
    urls = {1: "https://WWW.Example.com/en/1?x=/", 2: "http://m.example.com/en/2#a", 3: "http://other.com/x", 4: None,
            5: "no scheme", 6: "http://notexample.com", 7: "ftp://shop.net?q", 8: "http://shop.net/news/1"}
    urls |= {100 + n: f"http://shop.net/ads/{n}" for n in range(40)} | {200: "http://shop.net/ads"}
    table = spark.createDataFrame([(k, v, "x") for k, v in urls.items()], "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in judge_urls(table, rules).collect()}
    assert len(found) == len(urls)
    assert [found[n]["verdict"] for n in (1, 2, 3, 4, 5, 6, 7, 8, 100)] == [
        "allow", "block", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (found[1]["host"], found[1]["path"], found[1]["rule"]) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert (found[4]["host"], found[5]["path"], found[6]["rule"], found[7]["host"]) == ("", "", None, "shop.net")
    assert judge_urls(table.filter("false"), rules).count() == 0


def test_large_cells_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(meetings, "BLOCK_ROWS", 16)
    rows = spark.range(300).select("id", F.lit(1).alias("cell"))
    places = {}
    for r in meetings.meet(rows, rows.filter("id < 200"), ["cell"]).collect():
        places.setdefault(r["place"], ([], []))[r["is_query"]].append(r["id"])
    assert max(len(side) for place in places.values() for side in place) <= 3 * 16
    pairs = [(q, m) for members, queries in places.values() for q in queries for m in members]
    assert len(pairs) == len(set(pairs)) == 200 * 300
