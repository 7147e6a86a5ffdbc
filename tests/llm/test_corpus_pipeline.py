"""Stages of the corpus pipeline on small rows made up here."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    rows = [(4, words(1), "en"), (4, words(1), "en"), (None, words(1), None), (9, words(1), "en"),
            (None, words(2), "en"), (None, words(2), "en"), (4, words(3), "en"), (5, words(4), "en")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(
        [(words(1), 4), (words(2), None), (words(3), 4), (words(4), 5)])


def test_documents_stay_if_no_language_is_known(spark):
    rows = [(1, words(1), None), (2, "1234 !?", None), (3, None, None), (4, "", None), (5, "é", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5]
