"""One function per corpus job, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``. Each job applies one operator of this package to its whole
table and returns a digest of the result that is small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (embedding_dedup, hard_negatives, hilbert_shards, language_id, nearest, packing, personal_data,
                           piece_lattice, repeated_text, secrets, simhash, url_filter, whitening)

# Hosts and path starts whose pages are allowed or blocked whatever else is known about them.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _span_digest(spans: str, base_kinds: list[str]) -> list[Column]:
    """Counts per base kind, the hash of their positions, and the positions of all kinds."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(kinds))

    return [*[F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base_kinds],
            F.sha2(listed(of_kinds(base_kinds)).cast("binary"), 256).alias("base_sha256"),
            listed(F.col(spans)).alias("spans")]


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three differing bits."""
    return simhash.simhash_groups(read_corpus(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them.

    Documents whose id has a CRC-32 with remainder 2 modulo 4 are held out of training.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = language_id.train(docs, ~held_out)
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the folder
    named by the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur elsewhere are removed."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    The counts and ``base_sha256`` cover emails, IP addresses, card and phone
    numbers; ``spans`` also lists user addresses and account identifiers.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs).select("doc_id", *_span_digest("spans", personal_data.BASE_KINDS))


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts and positions of credentials in every document.

    The counts and ``base_sha256`` cover assigned values, access keys and long
    hexadecimal strings; ``spans`` also lists random strings. ``tokenizer_dir``
    holds ``byte_bpe_multi_50k.tiktoken``; it defaults to the folder named by
    the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return secrets.find_secrets(docs, ranks).select("doc_id", *_span_digest("secrets", secrets.BASE_KINDS))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards along a Hilbert curve of language, source and size."""
    return hilbert_shards.hilbert_shards(read_corpus(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with ``URL_RULES`` and learned path templates."""
    return url_filter.judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of at least 0.93, linked and grouped."""
    return embedding_dedup.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"), min_cosine=0.93)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    return nearest.nearest_neighbours(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the CRC-32 of the text decoded from them.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the folder
    named by the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = piece_lattice.encode_documents(read_corpus(spark, data_dir, "documents"), model)
    return piece_lattice.decode_documents(encoded, model).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding.

    A seventh of the rows is moved to the next label first, so that close rows with other labels exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, label)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 strongest uncorrelated components, one row per component."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    fit = whitening.fit_whitening(vectors, components=32)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
