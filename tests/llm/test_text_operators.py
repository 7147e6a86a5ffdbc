"""Text operators against brute-force versions, on small rows made up here."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spokewise.llm import language_id, packing, personal_data, piece_lattice, repeated_text, simhash
from spokewise.llm.repeated_text import repeated_prefixes

DOCS = "doc_id long, text string, lang string, component_id string"      # the last clashes with a result


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def odd_docs(spark):
    """Null and empty texts, white space only, repeated rows, a null id, one long text."""
    long = words(9, 4000)
    rows = [(1, None, None, "x"), (2, "", "en", None), (3, " \n\t", "en", "x"), (4, words(1, 60), "en", "x"),
            (4, words(1, 60), "en", "x"), (None, words(1, 60), None, "x"), (6, long, "en", "x"),
            (7, long[:9000] + words(3, 50), "de", "x"), (8, "1234 !?", "de", "x"), (9, "ab" * 300, "de", "x")]
    return spark.createDataFrame(rows, DOCS)


def brute_fingerprint(text, n=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(found[i:i + n]) for i in range(max(len(found) - n + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = words(5, 400).split()
    texts = [words(s, 30) for s in range(20)]
    for seed in range(80):
        rng, copy = random.Random(seed), list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_docs(spark).filter("doc_id is not null").select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    rows = [(r["doc_id"], brute_fingerprint(r["text"])) for r in docs.collect()]
    group = {d: d for d, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group) and _ == rows[3]:
            break
    found = simhash.simhash_groups(docs).collect()
    assert sorted((r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in found) == sorted(
        (d, f, group[d]) for d, f in rows)


def test_gray_index_finds_every_close_pair():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 40, dtype=np.uint64).repeat(50)
    codes = np.unique(codes ^ (np.uint64(1) << rng.integers(0, 64, len(codes), dtype=np.uint64)))
    codes = codes[np.argsort(simhash._gray_rank(codes))]
    found = {(int(a), int(b)) for i, j in simhash.GrayIndex(codes).close_pairs(3) for a, b in zip(i, j)}
    i, j = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes[None]) <= 3, 1))
    assert found == set(zip(i.tolist(), j.tolist()))


def test_large_top_nodes_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 8)
    codes = spark.createDataFrame([(n, 1 << n) for n in range(40)], "node long, code long")
    links = simhash.fingerprint_links(codes, 3).collect()
    reached = {0}
    for _ in range(40):
        reached |= {x for r in links if r["a"] in reached or r["b"] in reached for x in (r["a"], r["b"])}
    assert reached == set(range(40))


def test_repeated_prefixes_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        text = [rng.randint(0, 2) for _ in range(rng.randint(1, 60))]
        length = rng.randint(1, 8)
        strings = [tuple(text[i:i + length]) for i in range(len(text) - length + 1)]
        wanted = [strings.count(s) > 1 for s in strings] + [False] * min(length - 1, len(text))
        assert repeated_prefixes(np.array(text), length).tolist() == wanted[:len(text)]


def check_removed_repeats(docs, size):
    bodies = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = {}
    for _, body in bodies:
        for i in range(len(body) - size + 1):
            seen[body[i:i + size]] = seen.get(body[i:i + size], 0) + 1
    wanted = []
    for doc, body in bodies:
        gone = {k for i in range(len(body) - size + 1) if seen[body[i:i + size]] > 1 for k in range(i, i + size)}
        wanted.append((str(doc), bytes(b for i, b in enumerate(body) if i not in gone), len(gone),
                       sum(i - 1 not in gone for i in gone)))
    found = repeated_text.remove_repeats(docs, min_bytes=size)
    assert found.columns[:-4] == docs.columns
    assert sorted((str(r["doc_id"]), bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found.collect()) == sorted(wanted)


def test_removed_repeats_equal_brute_force(spark):
    check_removed_repeats(odd_docs(spark), 50)


def test_texts_without_ids_are_cut_by_their_own_repeats_only(spark):
    # The 32-bit hashes of the first two texts are equal.
    one, other = (hashlib.sha512(n).hexdigest() for n in (b"2259", b"189072"))
    docs = spark.createDataFrame([(None, one), (None, other), (3, one[20:90])], "doc_id long, text string")
    assert docs.select(F.hash("text")).distinct().count() == 2
    check_removed_repeats(docs, 50)


def test_passages_in_many_surroundings_are_dealt_out(spark, monkeypatch):
    edges, search = [], repeated_text._shared_windows
    monkeypatch.setattr(repeated_text, "FREQUENT", 8)
    monkeypatch.setattr(repeated_text, "_shared_windows", lambda rows, length: edges.append(rows) or search(rows, length))
    passage = words(1, 40)
    rows = [(n, words(100 + n, 12) + words(200 + n % 9, 3) + passage + words(300 + n % 7, 2) + words(400 + n, 12))
            for n in range(120)]
    check_removed_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    assert edges[0].groupBy("anchor").count().agg(F.max("count")).first()[0] <= 3 * 8


def test_personal_data_in_made_up_texts(spark):
    # All names, numbers and credentials here are invented.
    text = "é mail a.b+c@mail.example.com, 10.0.0.1 300.1.1.1, 4012 8888 8888 1881 +1 (555) 555-0100 password=ab12cd34"
    docs = spark.createDataFrame([(1, text, None), (2, None, None), (3, "", None)], "id long, text string, spans string")
    found = {r["id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s["kind"] for s in found[1]["spans"]] == ["email", "ip", "card", "phone", "account"]
    assert found[1]["redacted"] == "é mail [EMAIL], [IP] 300.1.1.1, [CARD] [PHONE] password=[ACCOUNT]"
    assert found[2]["spans"] == [] and found[2]["redacted"] is None and found[3]["redacted"] == ""


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(i, words(i, 40, "abcdefg" if i % 2 else "efghijk"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(docs, F.col("doc_id") < 100)
    found = language_id.identify(docs.filter("doc_id >= 100"), trees).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs(spark), trees).collect()}
    assert odd[1] == odd[2] == odd[3] == odd[8] == "und" != odd[4]
    assert language_id.train(docs.filter("false"), F.lit(True)) is None
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}


def test_code_lengths_equal_a_direct_count():
    """Order-by-order escapes on a tiny text, worked out with dictionaries."""
    text, size = b"abracadabra", language_id.ORDER
    padded = b"\0" * size + text
    grams = [int.from_bytes(padded[i:i + size + 1]) for i in range(len(text))]
    unique, counts = np.unique(np.array(grams, dtype=np.uint64), return_counts=True)
    trees = language_id.build_trees(unique, np.zeros(len(unique), dtype=int), counts, ["x"], 10000)

    def bits(context, symbol):
        after = [padded[i] for i in range(size, len(padded)) if padded[i - len(context):i] == context]
        rest = 8.0 if not context else None
        if after and symbol in after:
            return -np.log2(after.count(symbol) / (len(after) + len(set(after))))
        escape = np.log2((len(after) + len(set(after))) / len(set(after))) if after else 0.0
        return escape + (rest if rest is not None else bits(context[1:], symbol))

    for other in (b"abra", b"cab", b"xyz", b"a" * 9):
        data = b"\0" * size + other
        wanted = sum(bits(data[i - size:i], data[i]) for i in range(size, len(data)))
        assert trees.code_lengths([other])[0, 0] == pytest.approx(wanted, rel=1e-5)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        found = packing.pack_documents(odd_docs(spark).filter("doc_id <> 4"), file.read(), window_tokens=256).collect()
    tokenizer = Tokenizer.from_file(path)
    windows, docs = {}, {}
    for r in found:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        docs.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    for runs in (*windows.values(), *[[p[:2] for p in pieces] for pieces in docs.values()]):
        at = 0
        for start, length in sorted(runs):
            assert start == at
            at += length
    assert all(sum(n for _, n in w) <= 256 for w in windows.values())
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs(spark).filter("doc_id <> 4").collect()}
    assert {d: p[0][2] for d, p in docs.items()} == {
        d: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for d, t in texts.items()}


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    tokenizer, rng = Tokenizer.from_file(path), random.Random(4)
    parts = ["The", "é", "É", "it's", ".", ",", ", ", ". ", " ", "\n", "!", "_", "12", "ß", "́", "\x1c", "日", "İ", "Σ"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_pieces_equal_the_model_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = odd_docs(spark).select("doc_id", "text").unionByName(spark.createDataFrame(
        [(20, "The quick  brown\n\n fox, 日本 ☃ jumped."), (21, "ünïcödé    spaces ")], "doc_id long, text string"))
    encoded = piece_lattice.encode_documents(docs, model)
    texts = {hashlib.sha256((r["text"] or "").encode()).hexdigest(): r["text"] or "" for r in docs.collect()}
    library = SentencePieceProcessor(model_proto=model)
    for row in piece_lattice.decode_documents(encoded, model).collect():
        assert row["ids"] == library.encode(texts[hashlib.sha256(row["text"].encode()).hexdigest()])


@pytest.mark.parametrize("operator", [
    lambda d: simhash.simhash_groups(d), lambda d: repeated_text.remove_repeats(d),
    lambda d: personal_data.find_personal_data(d), lambda d: language_id.identify(d, None)])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_addresses_inside_addresses_take_linear_time_and_do_not_overlap():
    # Made-up addresses.
    text = "see http://site.test/?to=http://ann@site.test/users/ann2?x=http://bob@site.test/ end"
    spans = [s for s in personal_data.find_spans(text) if personal_data.KINDS[s.kind] == "address"]
    assert spans and all(a.end <= b.start for a, b in zip(spans, spans[1:]))
    assert text[spans[0].start:].startswith("http://ann@")
    started = time.perf_counter()
    personal_data.find_spans("a://" * 200_000)
    assert time.perf_counter() - started < 10


def test_fingerprints_link_through_rows_without_an_id(spark, monkeypatch):
    codes = [(1, 0b111), (None, 0b111111), (9, 0b111111111), (4, -1), (None, 1 << 40 | 0xFFF << 20)]
    coded = spark.createDataFrame(codes, "doc_id long, code long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: coded)
    found = simhash.simhash_groups(coded, 3, 3).collect()
    assert {(r["doc_id"], int(r["fingerprint"], 16)): r["component_id"] for r in found} == {
        (1, 7): 1, (None, 63): 1, (9, 511): 1, (4, 2 ** 64 - 1): 4, (None, codes[4][1]): None}
