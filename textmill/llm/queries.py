"""The corpus operators with production settings, over the tables of a data folder.

Each function takes the session and a folder with ``documents``, ``benchmark``, ``labels`` and ``embeddings``
(Parquet) and covers every row and every whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.alignment import align_tokens
from textmill.llm.benchmark_overlap import find_items
from textmill.llm.class_model import score_texts
from textmill.llm.content_sort import find_exact_copies
from textmill.llm.license_scan import scan_licenses
from textmill.llm.line_rules import judge_texts
from textmill.llm.near_copies import join_near_copies
from textmill.llm.packing import pack_texts
from textmill.llm.secret_ledger import scan_versions
from textmill.llm.tables import remainder
from textmill.llm.toxicity import learn, score_toxicity
from textmill.llm.whitening import whiten
from textmill.sources.lines import read_table


def rank_file() -> str:
    """Rank file of the byte-level BPE tokenizer with 50k ids, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text; a seventh of the texts is held out of training."""
    return score_texts(read_table(spark, data_dir, "documents"), remainder("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all texts in sequences of 1024 tokens, each with a checksum of its ids."""
    pieces = pack_texts(read_table(spark, data_dir, "documents"), rank_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text; a quarter of the labels is held out of training."""
    docs, labels = (read_table(spark, data_dir, x) for x in ("documents", "labels"))
    held_out = remainder("doc_id", 4) == 2
    scored = score_toxicity(docs, learn(docs, labels, ~held_out))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of a text's words stands in a benchmark too."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every text stands in benchmark items, which ones, and whether that is too much."""
    docs, items = (read_table(spark, data_dir, x) for x in ("documents", "benchmark"))
    found = find_items(docs, items, ["doc_id"]).withColumn("n_hit", hit_words(F.col("hits")))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and how many it was linked with."""
    return join_near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text: counts of the basic kinds, a digest of their spans, and all spans."""
    found = scan_versions(read_table(spark, data_dir, "documents"), ["doc_id"])
    basic = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every text that its quality is judged by, and whether it is kept."""
    return judge_texts(read_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "quality.*").drop("clean_text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every text."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"), "notices")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays, and how many are equal."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of every embedding, with variance 1."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document in two vocabularies cover each other."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, data_dir, "documents"), rank_file(), model_file)
