"""Exact copies found by sorting texts by content.

A small sample of the rows gives splitters that cut all texts, ordered by their first characters,
their digest and their id, into ranges of about equal size. Each range is sorted by one task, so
equal texts become neighbours and are compared in full. The id is part of that order, hence a text
with very many copies fills several ranges instead of one; what those ranges found is then put
together, which takes one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.tables import written

#: Sampled rows per range. Their keys, of at most 220 characters each, are all that the driver sees.
SAMPLES = 20
BLANKS = r"[\x20\x09-\x0D]+"
#: Greater than every key, so that the list of splitters is never empty.
LAST = "~"


def _content(text: Column, digest: Column) -> Column:
    return F.concat_ws(".", F.hex(F.encode(F.substring(text, 1, 16), "UTF-8")), digest)


def _id_order(doc_id: Column) -> Column:
    """Text that sorts as the id does, with null last."""
    return F.coalesce(F.lpad(F.hex(doc_id.cast("bigint").bitwiseXOR(F.lit(-(2**63)))), 16, "0"), F.lit("null"))


def _splitters(rows: DataFrame, key: Column, ranges: int) -> list[str]:
    n = rows.count()
    share = min(1.0, SAMPLES * ranges / max(n, 1))
    sampled = sorted(x.key for x in rows.sample(share, seed=1).select(key.alias("key")).collect())
    return [*(sampled[len(sampled) * k // ranges] for k in range(1, ranges) if sampled), LAST]


def _range_of(key: Column, splitters: Column, n: int) -> Column:
    """How many splitters are not greater than ``key``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(n.bit_length()))))
    not_above = lambda at: F.coalesce(F.get(splitters, at - 1) <= key, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(not_above(at + step), at + step).otherwise(at))


def find_exact_copies(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Tell for every row of ``docs`` (``doc_id``, ``text``) which of its copies stays.

    Texts are equal if they are identical after each run of blanks became one space; a null text is
    empty. Returns ``doc_id``, ``keep_id`` (smallest id of the equal texts), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text. Of repeated rows with the smallest id one is kept; a
    null id is greater than all others. Other columns are ignored; no rows give no rows.

    ``ranges`` is the number of sorting tasks, by default ``spark.sql.shuffle.partitions``.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    rows = docs.select("doc_id", text.alias("text"))
    digest = F.sha2("text", 256)
    found = _splitters(rows, F.concat_ws(".", _content(F.col("text"), digest), _id_order(F.col("doc_id"))), ranges)
    splitters = F.split(F.lit(",".join(found)), ",")

    keyed = rows.withColumn("text_sha256", digest).withColumn("content", _content(F.col("text"), F.col("text_sha256")))
    key = F.concat_ws(".", "content", _id_order(F.col("doc_id")))
    placed = keyed.withColumn("range", _range_of(key, splitters, len(found)))
    goes_on = lambda at: F.coalesce(F.get(splitters, at).startswith(F.col("content")), F.lit(False))
    dealt = placed.withColumn("spread", goes_on(F.col("range") - 1) | goes_on(F.col("range"))).drop("content").repartitionById(ranges, "range")

    equal = Window.partitionBy("range", "text").orderBy(F.col("doc_id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = written(dealt.select(
        "doc_id", "text_sha256", "range", "spread", F.first("doc_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"), (F.row_number().over(equal) == 1).alias("kept")), "content-sort")

    # Texts at the edge of a range: at most one for each splitter, so they are few enough to broadcast.
    edges = local.where("spread and kept").groupBy("text_sha256").agg(
        F.min("range").alias("first_range"), F.min_by("keep_id", "range").alias("first_id"), F.sum("group_size").alias("total"))
    spread = F.col("first_range").isNotNull()
    return local.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id", F.when(spread, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (~spread | (F.col("range") == F.col("first_range")))).alias("kept"), "text_sha256")
