"""Corpus jobs: each applies one operator to a whole table of a data folder.

A data folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
Parquet tables.  Models are fitted on one part of the labelled ids, so the
rest measures them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import bpe_codec, decontamination, lexical_search, near_duplicates, quality_classifier, quality_rules, secret_scan, toxicity
from trendspark.llm import sentencepiece_codec, sharding, warc_archive
from trendspark.llm.labels import fold
from trendspark.session import new_work_dir

SHARD_BYTES = 64 * 2**20
MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, which: int):
    return F.coalesce(fold(folds) == which, F.lit(False))


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with place and edit distance."""
    return decontamination.find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    return sentencepiece_codec.encode_documents(_table(spark, data_dir, "documents"), tokenizer_model(), decoded=True)


def word_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word-end token ids of every document, as digests of the ids and of the
    text that they decode to; NULL texts count as empty."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    documents = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = bpe_codec.decode_documents(bpe_codec.encode_documents(documents, definition), definition)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 50)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none over 64 MiB of text."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), SHARD_BYTES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; good from 0.7."""
    documents = _table(spark, data_dir, "documents")
    held_out = _held_out(4, 2)
    model = quality_classifier.fit_quality(documents, _table(spark, data_dir, "labels"), ~held_out)
    scored = quality_classifier.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(secret_scan.span_list("base"), 256).alias("base_sha256"), secret_scan.span_list("spans").alias("spans")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages; toxic from 0.5."""
    documents = _table(spark, data_dir, "documents")
    held_out = _held_out(5, 0)
    model = toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = new_work_dir(spark, "archives")
    names = warc_archive.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc_archive.read_archives(spark, folder, names)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
