"""Join texts whose sets of word shingles are similar, by a forest of MinHash prefix trees.

Each text has a signature of minima under many hash functions. A tree orders the texts by some
of these minima in its own order; texts under one node share a prefix. Matching begins with
long prefixes, which only close copies share, and goes on with shorter ones until the chance
that two texts at the threshold meet under some node reaches the target recall. Under each node
every text is paired with the node's first one, never with all others, so a node with a third
of all texts gives as many pairs as it has texts. Every node has an order of its own, so the texts
of a group take turns in being first and are compared with different ones. Each pair is then
verified on the exact sets, and texts that are linked, directly or through others, form a class.
Texts linked to the same first ones need no links of their own to them all for that: one each, and
those between the first ones, lead to the same classes.

Two similar texts may share nodes only with first ones that are like neither, as among many texts
with a long passage in common. Hence all texts that share a node with another are also joined
across classes, exactly, on their rarest shingles. Links are counted last: in each class every
set is compared with every other, many at a time as products of matrices, so that a class of many
thousand different texts needs no row for each pair.

Texts with the same set of shingles are one text from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.tables import written
from textmill.llm.words import ALPHANUMERIC, chunks, mix, shingles, words
from textmill.session import checkpoint_root

SHINGLE = 5
N_MINIMA, N_TREES, LONGEST = 96, 32, 12
#: Sets, and shingles in them, that a block of a large class has on average at most.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, N_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Which minima a tree looks at, in its order.
_TREES = np.stack([_RANDOM.permutation(N_MINIMA)[:LONGEST] for _ in range(N_TREES)])


def meeting_chance(similarity: float, depth: int) -> float:
    """Chance that two texts share a prefix of ``depth`` in some tree.

    All trees draw on the same minima, so this depends on how many of them are equal.
    """
    chance = 0.0
    for equal in range(N_MINIMA + 1):
        share = math.comb(N_MINIMA, equal) * similarity**equal * (1 - similarity) ** (N_MINIMA - equal)
        chance += share * (1 - (1 - math.comb(equal, depth) / math.comb(N_MINIMA, depth)) ** N_TREES)
    return chance


def prefix_lengths(threshold: float, recall: float) -> tuple[int, int]:
    """The longest prefix to match and the one at which the forest reaches ``recall``."""
    depth = LONGEST
    while depth > 1 and meeting_chance(threshold, depth) < recall:
        depth -= 1
    return LONGEST, depth


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where those of each text begin."""
    found = shingles(words(texts, ALPHANUMERIC, lower=True), SHINGLE)
    own = [np.unique(found.hashes[a:b]) for a, b in zip(found.first, found.first[1:])]
    return np.concatenate([*own, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int64)


def _set_ids(flat: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set; null for a text without words is left to the caller."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat ^ np.uint64(0xA5A5)), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sign(depths: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            flat, first = _sets(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            minima = np.zeros((len(batch), N_MINIMA), np.uint64)
            for k in range(N_MINIMA if len(full) else 0):
                minima[full, k] = np.minimum.reduceat(flat * _FACTORS[k], first[full])
            nodes, keys = [], np.broadcast_to(np.arange(1, N_TREES + 1, dtype=np.uint64), (len(batch), N_TREES))
            for depth in range(max(depths)):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, _TREES[:, depth]])
                if depth + 1 in depths:
                    nodes.append(keys)
            at = pa.array(np.arange(len(batch) + 1) * N_TREES, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(x.reshape(-1).view(np.int64))) for x in nodes]
            size = np.diff(first)
            arrays = [batch.column("doc_id"), batch.column("content"), pa.array(_set_ids(flat, first), mask=size == 0), pa.array(size), *lists]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "content", "set_id", "size", "short", "long"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        flat, first = _sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(_set_ids(flat, first)), lists], ["set_id", "shingles"])


def _texts_under(rows: DataFrame, node: str) -> DataFrame:
    """Texts that share a node with others, each with the node's first one (``head``).

    Every node has an order of its own.
    """
    first = lambda column: F.min_by(column, F.xxhash64("set_id", node))
    heads = rows.groupBy(node).agg(
        first("set_id").alias("head"), first("size").alias("head_size"), F.min("set_id").alias("_least"), F.max("set_id").alias("_last"))
    return rows.join(heads.filter("_least < _last").drop("_least", "_last"), node)


def _pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Each text with its node's first one, the greater id as ``set_id``; ``member`` is the one that
    was not first. Sets of very different sizes cannot be similar and are left out."""
    alike = F.least("size", "head_size") >= threshold * F.greatest("size", "head_size")
    return texts.filter((F.col("set_id") != F.col("head")) & alike).select(
        F.greatest("set_id", "head").alias("set_id"), F.least("set_id", "head").alias("head"), F.col("set_id").alias("member"))


def _spanning(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that lead to the same classes as ``links``, but are far fewer in large groups.

    Each ``member`` is linked to the least of the first texts it was compared with, and so are the
    others of these. A text is a member once in each tree and depth, so no window is large.
    """
    first = F.when(F.col("member") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    met = links.select("member", first.alias("first")).withColumn("least", F.min("first").over(Window.partitionBy("member")))
    return met.select("member", "least").union(met.select("first", "least")).toDF("a", "b").filter("a != b").distinct().checkpoint()


def linked_classes(links: DataFrame) -> DataFrame:
    """``set_id`` and ``label``, the smallest id that ``links`` (``a``, ``b``) lead to from it.

    In each round every id takes the smallest label among its neighbours and then that label's
    own, so the paths that remain halve at least; each round is checkpointed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("label")).select(F.col("a").alias("set_id"), F.least("a", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("set_id")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("a") == F.col("set_id")).select("set_id", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        of = labels.select(F.col("set_id").alias("_of"), F.col("label").alias("_next"))
        after = lower.join(of, F.col("label") == F.col("_of")).select("set_id", "before", F.least("label", "_next").alias("label")).checkpoint()
        labels = after.select("set_id", "label")
        if after.filter("label < before").isEmpty():
            return labels


def _similar(pairs: DataFrame, exact: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (``set_id``, ``head``) whose sets have a Jaccard similarity of ``threshold``."""
    heads = exact.select(F.col("set_id").alias("head"), F.col("shingles").alias("head_shingles"))
    shared = F.size(F.array_intersect("shingles", "head_shingles"))
    similar = shared >= threshold * (F.size("shingles") + F.size("head_shingles") - shared)
    return pairs.join(exact, "set_id").join(heads, "head").filter(similar).select(*pairs.columns)


def _across(exact: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """All pairs (``set_id``, ``head``) of similar sets with different labels, and both labels.

    Every set is put in one order: shingles of a single class, then the others from rare to common.
    Two sets share nothing before their first common shingle, so what follows it must be
    long enough in both for the similarity asked for. Shingles of a single class are never common.
    """
    known = exact.join(labels, "set_id", "left").select("set_id", F.coalesce("label", "set_id").alias("label"), F.size("shingles").alias("size"), "shingles")
    each = known.select("set_id", "label", "size", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("label").alias("_least"), F.max("label").alias("_last")).filter("_least < _last")
    ordered = each.join(common.select("shingle", "n"), "shingle").groupBy("set_id", "label", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    # ``rest`` counts the shingles from this one on. A little less than the exact bound is
    # asked for, since all pairs are verified.
    bound = threshold - 1e-9
    least = 2 * bound / (1 + bound)
    begins = written(ordered.filter(F.size("common") >= bound * F.col("size")).select(
        "set_id", "label", "size", F.size("common").alias("_n"), F.posexplode("common").alias("_at", "x")).select(
        "set_id", "label", "size", "x.shingle", (F.col("_n") - F.col("_at")).alias("rest")).filter(F.col("rest") >= bound * F.col("size")), "rare-shingles")
    smaller = begins.filter(F.col("rest") >= least * F.col("size"))
    larger = begins.select("shingle", *(F.col(c).alias(f"head_{c}") for c in ("set_id", "label", "size", "rest")))
    met = smaller.join(larger, "shingle").filter(
        (F.col("label") != F.col("head_label")) & (F.col("size") <= F.col("head_size")) & (F.col("size") >= bound * F.col("head_size"))
        & (F.least("rest", "head_rest") >= least / 2 * (F.col("size") + F.col("head_size"))))
    # Sets of one size meet both ways round.
    ids, of = F.array("set_id", "head_set_id"), F.array("label", "head_label")
    turned = F.when(F.col("set_id") > F.col("head_set_id"), F.lit(0)).otherwise(F.lit(1))
    pairs = met.select(ids[turned].alias("set_id"), ids[1 - turned].alias("head"), of[turned].alias("label"), of[1 - turned].alias("head_label")).distinct()
    return _similar(pairs, exact, threshold)


def _count_similar(threshold: float):
    """Count links between two blocks of a class, or inside one; a set's count adds up the copies of the others."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy().astype(np.float64)
        sizes = group["size"].to_numpy().astype(np.int64)
        flat = pa.concat_arrays([x.flatten() for x in group["shingles"].chunks]).to_numpy()
        _, column, held = np.unique(flat, return_inverse=True, return_counts=True)
        # A shingle of one set alone is not shared.
        column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
        row = np.repeat(np.arange(len(sizes)), sizes)[column >= 0]
        column = column[column >= 0]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        shared = np.zeros((len(one), len(other)), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [begin, begin + 4096])
            has = np.zeros((len(sizes), min(4096, int(column[-1]) + 1 - begin)), np.float32)
            has[row[a:b], column[a:b] - begin] = 1
            shared += has[one] @ has[other].T
        shared = shared.astype(np.float64)
        similar = shared >= threshold * (sizes[one][:, None] + sizes[other] - shared)
        found = np.zeros(len(sizes))
        if block.min() == block.max():
            np.fill_diagonal(similar, False)
        else:
            found[other] = copies[one] @ similar
        found[one] = similar @ copies[other]
        return pa.table({"set_id": group["set_id"], "others": found.astype(np.int64)})

    return run


def _links_inside(exact: DataFrame, member: DataFrame, threshold: float) -> DataFrame:
    """``set_id`` and ``others``, the texts of all other sets of its class (``label``) that are similar.

    A large class is dealt into blocks, and each two blocks are compared in a group of their own.
    """
    sized = exact.withColumn("size", F.size("shingles").cast("long"))
    classes = member.join(sized.select("set_id", "size"), "set_id").groupBy("label").agg(F.count("*").alias("n"), F.sum("size").alias("total")).filter("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    dealt = member.join(classes.select("label", blocks.alias("blocks")), "label").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    met = dealt.join(sized, "set_id").withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("set_id", "label", "copies", "size", "shingles", "block", F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other")).groupBy(
        "label", "one", "other").applyInArrow(_count_similar(threshold), "set_id bigint, others bigint").groupBy("set_id").agg(F.sum("others").alias("others"))


def rows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text ``wanted`` (``doc_id``, ``content``) names, each once."""
    # A null id matches a null one; no two texts share both the id 0 and the hash by chance.
    key = lambda df, content: df.withColumns({"_id": F.coalesce("doc_id", F.lit(0)), "_content": content})
    chosen = key(docs, F.xxhash64("text")).join(key(wanted, F.col("content")).select("_id", "_content"), ["_id", "_content"], "left_semi")
    return chosen.dropDuplicates(["_id", "_content"]).drop("_id", "_content")


def join_near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Classes of texts whose sets of five-word shingles have a Jaccard similarity of ``threshold``.

    Words are runs of letters, ASCII digits and characters beyond ASCII, lower-cased (A-Z); a
    text of fewer than five words is one shingle. Returns a row for each row of ``docs``
    (``doc_id``, ``text``): ``doc_id``, ``content`` (a hash of the text), ``class_id`` (the smallest
    ``doc_id`` of the class), ``n_links`` (rows with the same set of shingles, and those of all
    other texts of the class that are similar to this one) and ``first_content`` (the smallest content
    hash among the rows that have the class's id). Texts without words are alike to none and are
    classes of their own; repeated rows are copies. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    long, short = prefix_lengths(threshold, recall)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    signed = written(rows.mapInArrow(
        _sign((short, long)), "doc_id bigint, content bigint, set_id bigint, size bigint, short array<bigint>, long array<bigint>"), "signatures")
    sets = written(signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "content")).alias("row"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("short").alias("short"), F.first("long").alias("long")), "shingle-sets")

    under = sets.select("set_id", "size", F.explode(F.arrays_zip("short", "long")).alias("node"))
    met = written(_texts_under(under.select("set_id", "size", "node.short", "node.long"), "short"), "tree-nodes")
    closer = _texts_under(met.drop("head", "head_size"), "long")
    pairs = written(_pairs(met, threshold).union(_pairs(closer, threshold)).groupBy("set_id", "head").agg(F.min("member").alias("member")), "candidate-pairs")

    wanted = met.select("set_id").distinct().join(sets.select("set_id", "row.*"), "set_id").select("doc_id", "content")
    chosen = rows_of(rows, wanted)
    exact = written(chosen.select("text").mapInArrow(_shingle_sets, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"]), "exact-sets")
    links = written(_similar(pairs, exact, threshold).select(F.col("set_id").alias("a"), F.col("head").alias("b"), "member"), "links")

    labels = linked_classes(_spanning(links))
    across = _across(exact, labels, threshold).select(F.col("label").alias("a"), F.col("head_label").alias("b")).distinct()
    joined = linked_classes(across).withColumnRenamed("set_id", "_before")
    labels = sets.select("set_id", "row", "copies").join(labels, "set_id", "left").withColumn("_before", F.coalesce("label", "set_id")).drop("label")
    labels = written(labels.join(joined, "_before", "left").select("set_id", "row", "copies", F.coalesce("label", "_before").alias("label")), "classes")
    counted = _links_inside(exact, labels.select("set_id", "label", "copies"), threshold)
    member = labels.join(counted, "set_id", "left").select(
        "set_id", "row", "label", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    first = member.groupBy("label").agg(F.min("row").alias("first"))
    known = member.join(first, "label").select("set_id", "n_links", "first")
    return signed.select("doc_id", "content", "set_id").join(known, "set_id", "left").select(
        "doc_id", "content", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("set_id").isNull(), F.col("content")).otherwise(F.col("first.content")).alias("first_content"))

