"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and, but for the
last, returns documents with the same columns. ``run`` writes each stage's
result to the shared work folder and reads it back for the next one, so a lost
executor never sends a run back to the start.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import language_id, packing, personal_data, repeated_text, simhash
from spokewise.session import work_dir

MIN_LANGUAGE_SCORE = 0.5
WINDOW_TOKENS = 2048
REMEMBERED_WORDS = 250_000     # in packing; its workers also serve other stages, so words are forgotten after each task


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """``columns`` with a new text and, where there is such a column, its length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language is likely to have written.

    The statistics are learned from the documents' own labels. Without any
    label no language can be told, and every document with a letter stays.
    Null and empty texts go.
    """
    trees = language_id.train(docs, F.lit(True))
    if trees is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.withColumn("_lang", F.col("lang")), trees)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(
        *docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of every group of near duplicates: one with the smallest id.

    Rows that repeat an id are told apart, and rows without an id are grouped
    like any other; one of them is kept only if no row of its group has an id.
    """
    work_dir(spark)
    # Saved, so that a row has the same number wherever it is read.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = simhash.simhash_groups(rows, shingle_words=3, max_distance=3, id_col="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    first = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur elsewhere; documents left empty stay as such.

    A character of which the cut left only some bytes goes as well.
    """
    found = repeated_text.remove_repeats(docs, min_bytes=200)
    whole = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    return _with_text(found, docs.columns, F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _with_text(personal_data.find_personal_data(docs), docs.columns, F.col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into sequences of ``WINDOW_TOKENS`` tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), window_tokens=WINDOW_TOKENS,
                                       remembered_words=REMEMBERED_WORDS, keep_words=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir`` and return the packed pieces."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
