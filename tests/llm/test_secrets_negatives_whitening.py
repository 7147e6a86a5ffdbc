"""Secrets, hard negatives and whitening against brute-force versions, on rows made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import jobs
from spokewise.llm.hard_negatives import hard_negatives, strassen
from spokewise.llm.secrets import find_secrets
from spokewise.llm.whitening import fit_whitening, joined, spectrum_of, whiten

PATTERNS = [("assign", r"(?a:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
            ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+")]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def fixed_spans(text):
    """Fixed kinds by their plain patterns."""
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            enough = [lambda: len(m[1]) >= 6, lambda: len(m[0]) >= 20, lambda: len(m[0]) >= 24][order]()
            if enough:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


def test_secret_job_equals_plain_patterns(spark, tmp_path):
    # Made-up credentials between scraps that almost match.
    scraps = ["password", "API_KEY", "apikey", "ſecret", "Token", "=", ":", " ", "\"", "'", "\n", "hunter22", "abc", "AKIA",
              "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "🙂", ".", "-"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(scraps, k=rng.randint(0, 25))) for _ in range(3000)] + [None, "", "a" * 200_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = fixed_spans(text)
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k, _ in PATTERNS] == [sum(s.startswith(k) for s in expected) for k, _ in PATTERNS]
        assert [s for s in found[i]["spans"].split(",") if s and not s.startswith("random")] == expected


def test_random_strings_are_told_from_words_and_identifiers(spark, ranks):
    secret = "q7Rz0XvK2mWp9LtB4nYc"         # made up
    kept = ["internationalization_of_settings", "/usr/local/share/documents/readme", "3f2504e0-4f89-11d3-9a0c-0305e82c3301",
            "d41d8cd98f00b204e9800998ecf8427e", "1234567890123456789012", "Donaudampfschifffahrtsgesellschaft", "=" * 80]
    rows = [(0, f"é use {secret} here", "x")] * 2 + [(i + 1, f"see {text} now", "x") for i, text in enumerate(kept)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = find_secrets(docs, ranks)
    assert found.columns == ["doc_id", "text", "secrets"]
    by_id = {r["doc_id"]: [tuple(s) for s in r["secrets"] if s["kind"] == "random"] for r in found.collect()}
    assert by_id == {0: [("random", 6, 26)], **{i + 1: [] for i in range(len(kept))}}
    assert found.count() == len(rows)
    assert find_secrets(docs.limit(0), ranks).count() == 0


def test_recursive_product_is_exact():
    rng = np.random.default_rng(2)
    for rows, inner, columns in [(1, 1, 1), (33, 65, 130), (70, 64, 71), (0, 5, 3), (40, 0, 40)]:
        small, large = rng.integers(-300, 300, (rows, inner)), rng.integers(-1 << 45, 1 << 45, (inner, columns))
        assert (strassen(small, large) == small @ large).all()


EMBEDDINGS = "vec_id long, embedding array<float>, label int, rank string"


def embeddings(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 12)) * 0.3
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.1).astype(np.float32).tolist(), i % 4, "x") for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 3, "x") for i in range(40)]                   # copies, so that scores tie
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    return rows, spark.createDataFrame(
        rows + [(2000 + 50 * i, v, 1, "x") for i, v in enumerate(odd)] + [(3000, rows[0][1], None, "x")], EMBEDDINGS)


def test_hard_negatives_equal_brute_force(spark):
    rows, table = embeddings(spark)
    whole = {i: np.floor(256 * np.array(v, dtype=float)).astype(int) for i, v, *_ in rows}
    labels = {i: label for i, _, label, _ in rows}
    expected = []
    for anchor in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scored if labels[i] == labels[anchor]][:5]:
            fitting = [(-s, i) for s, i in scored if labels[i] != labels[anchor] and 50 * score <= -100 * s <= 95 * score][:3]
            expected += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fitting, 1)]
    found = hard_negatives(table.repartition(5), F.col("vec_id") % 50 == 0, F.col("label"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives(table.limit(0), F.lit(True), F.col("label")).count() == 0
    one_label = table.filter("label = 1")
    assert hard_negatives(one_label, F.lit(True), F.col("label")).count() == 0


def test_joined_spectra_equal_a_direct_decomposition():
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 20)) * np.linspace(1, 50, 20)).astype(np.int64)
    x[:, 3] = 7                                    # no variance
    x[50:90] = x[0]
    parts = joined(joined(spectrum_of(x[:1]), spectrum_of(x[1:120])), spectrum_of(x[120:]))
    scatter = np.cov(x.T, bias=True) * len(x)
    assert parts.n == 300 and (parts.sums == x.sum(0)).all()
    assert np.allclose(parts.axes * parts.values @ parts.axes.T, scatter, atol=1e-9 * scatter.max())


def test_whitened_embeddings_equal_a_direct_computation(spark):
    rows, table = embeddings(spark)
    table = table.filter("vec_id < 3000").repartition(40)           # more parts than are joined at once
    x = np.floor(64 * np.array([r[1] for r in rows], dtype=float)).astype(int) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    fit = fit_whitening(table, components=5)
    assert fit.n == len(rows) and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, (values / values.sum())[:5], rtol=1e-9)
    found = {r["vec_id"]: r for r in whiten(table, fit).collect()}
    assert found.keys() == {r[0] for r in rows}
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    white = (x - x.mean(0)) @ fit.axes / np.sqrt(values[:5])
    for (i, *_), away, expected in zip(rows, deviation, white):
        assert found[i]["deviation"] == away and np.allclose(found[i]["whitened"], expected, atol=1e-9)


def test_whitening_without_variance(spark):
    _, table = embeddings(spark)
    for few in (table.limit(0), table.filter("vec_id = 1"), table.filter("vec_id = 2000")):
        fit = fit_whitening(few)
        assert len(fit.variances) == 0
        assert all(r["whitened"] == [] for r in whiten(few, fit).collect())
