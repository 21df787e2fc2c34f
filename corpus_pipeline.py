"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``docs``, with
documents left out or texts changed; what a stage returns is written and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.benchmark_overlap import find_items
from textmill.llm.line_rules import judge_texts
from textmill.llm.near_copies import join_near_copies, rows_of
from textmill.llm.packing import pack_texts
from textmill.llm.queries import hit_words, is_contaminated, rank_file
from textmill.llm.secret_ledger import redact, scan_versions
from textmill.session import new_run_dir
from textmill.sources.lines import read_table


def _beside(docs: DataFrame, added: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage that adds columns, with columns of ``docs`` of the same names out of its way."""
    aside = {c: f"{c} of documents" for c in docs.columns if c.lower() in added}
    done = stage(docs.withColumnsRenamed(aside))
    return done.drop(*added).withColumnsRenamed({v: k for k, v in aside.items()}).select(*(f"`{c}`" for c in docs.columns))


def _with_text(df: DataFrame, text: F.Column) -> DataFrame:
    """Change the text and, if it is there, the column that counts its characters."""
    out = df.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in df.columns else out


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail as a whole or lose too many lines."""
    return _beside(docs, ["quality"], lambda df: _with_text(
        judge_texts(df, df.columns).filter("quality.kept"), F.col("quality.clean_text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = join_near_copies(docs)
    first = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("content") == F.col("first_content")))
    return rows_of(docs, first)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    items = read_table(spark, data_dir, "benchmark")
    return _beside(docs, ["n_words", "hits", "item_ids"], lambda df: find_items(df, items, df.columns).filter(
        ~is_contaminated(hit_words(F.col("hits")), F.col("n_words"))))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return _beside(docs, ["findings"], lambda df: _with_text(scan_versions(df, df.columns), redact(F.col("text"), F.col("findings"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_texts(docs, rank_file())


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
