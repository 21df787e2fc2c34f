"""Which tokens of two tokenizers cover the same bytes, and how often they meet in a corpus.

The tokens of both sides end at growing byte offsets. An offset where both end closes a group.
Finding these offsets is a merge of two sorted lists, which is cut into pieces of equal work: on
every so many-th diagonal of the merge a binary search finds how many ends of each side lie before
it. Pieces are merged on their own, and an end that was cut from its twin is put back at the border.
All texts of a batch are merged at once, so a piece holds many short texts or a part of a long one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from textmill.llm.packing import encode_plain, tokenizer
from textmill.llm.tables import written
from textmill.llm.words import chunks

PIECE = 1 << 15
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE = 4096
BITS = 20
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs array<bigint>, links array<bigint>")


class Vocabularies(NamedTuple):
    """Bytes of every token of side b, lengths of those of both sides, and ids with the sign that follows them."""

    bytes_b: list[bytes]
    length_a: np.ndarray
    length_b: np.ndarray
    written: list[str]


@functools.cache
def _pieces(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@functools.cache
def _vocabularies(rank_file: str, model_file: str) -> Vocabularies:
    a, b = tokenizer(rank_file), _pieces(model_file)
    bytes_a = [a.decode_single_token_bytes(i) for i in range(a.n_vocab)]
    names = [b.id_to_piece(i) for i in range(b.vocab_size())]
    bytes_b = [bytes([int(x[3:-1], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    lengths = [np.array([len(x) for x in side], np.int64) for side in (bytes_a, bytes_b)]
    n = max(len(bytes_a), len(bytes_b))
    return Vocabularies(bytes_b, *lengths, [f"{i}{sign}" for sign in ",|;" for i in range(n)])


def cut_merge(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` come first among 0, size, 2 * size, ... merged numbers, and
    among all. Of equal numbers the one in ``a`` comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        before = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        high = np.where(searching & ~before, middle, high)
        low = np.where(before, middle + 1, low)
    return low, diagonal - low


def shared_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> np.ndarray:
    """Numbers that two growing lists share."""
    if not len(a) or not len(b):
        return a[:0]
    in_a, in_b = cut_merge(a, b, size)
    found = [np.intersect1d(a[i:k], b[j:m], True) for i, k, j, m in zip(in_a, in_a[1:], in_b, in_b[1:])]
    # An end in ``a`` whose twin is the first one behind the border.
    border = (in_a > 0) & (in_b < len(b))
    torn = a[in_a[border] - 1]
    found.append(torn[torn == b[in_b[border]]])
    # No end is found twice, and nearly all are in order, which makes a stable sort fast.
    return np.sort(np.concatenate(found), kind="stable")


def _links(text: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, id, id) of all links, packed in one number each, and how many links have them.

    The tokens of group ``g`` are ``first_a[g]:first_a[g + 1]`` and likewise for ``b``; ``text`` says
    whose group it is.
    """
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    wide = n_a * n_b > WIDE
    group = np.repeat(np.arange(len(n_a)), n_a)
    times = np.where(wide, 0, n_b)[group]
    left = np.repeat(np.arange(len(group)), times)
    right = np.arange(len(left)) + np.repeat(first_b[group] - np.cumsum(times) + times, times)
    keys, counts = [text[group[left]] << 2 * BITS | ids_a[left] << BITS | ids_b[right]], [np.ones(len(left), np.int64)]
    for g in np.flatnonzero(wide):
        (a, times_a), (b, times_b) = (
            np.unique(ids[first[g] : first[g + 1]], return_counts=True) for ids, first in ((ids_a, first_a), (ids_b, first_b)))
        keys.append((text[g] << 2 * BITS | a[:, None] << BITS | b).ravel())
        counts.append((times_a[:, None] * times_b).ravel())
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _align(texts: list[str | None], rank_file: str, model_file: str) -> list[pa.Array]:
    """The columns of ALIGNED but ``doc_id`` for some texts."""
    known, byte_level, pieces = _vocabularies(rank_file, model_file), tokenizer(rank_file), _pieces(model_file)
    ids_a, ids_b, n_a, n_b, size = [], [], [], [], []
    for text in texts:
        data = f" {text}".encode() if text else b""
        a = encode_plain(rank_file, f" {text}") if text else []
        b = pieces.encode(text) if text else []
        if b"".join(map(known.bytes_b.__getitem__, b)) != data or byte_level.decode_bytes(a) != data:
            a, b, data = [], [], b""
        ids_a.extend(a)
        ids_b.extend(b)
        n_a.append(len(a))
        n_b.append(len(b))
        size.append(len(data))
    ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a, ends_b = np.cumsum(known.length_a[ids_a]), np.cumsum(known.length_b[ids_b])
    shared = shared_ends(ends_a, ends_b)
    first_a, first_b = (np.append(0, np.searchsorted(ends, shared, "right")) for ends in (ends_a, ends_b))
    text = np.searchsorted(np.cumsum(size), shared)

    # Ids in the order of the written groups, each with the sign behind it.
    sign_a, sign_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    sign_a[first_a[1:] - 1], sign_b[first_b[1:] - 1] = 1, 2
    group_a, group_b = np.repeat(np.arange(len(shared)), np.diff(first_a)), np.repeat(np.arange(len(shared)), np.diff(first_b))
    signed = np.empty(len(ids_a) + len(ids_b), np.int64)
    per_sign = len(known.written) // 3
    signed[np.arange(len(ids_a)) + first_b[group_a]] = ids_a + per_sign * sign_a
    signed[np.arange(len(ids_b)) + first_a[group_b + 1]] = ids_b + per_sign * sign_b
    at = np.append(0, np.cumsum(np.add(n_a, n_b)))
    digests = [
        hashlib.sha256("".join(map(known.written.__getitem__, signed[i:k].tolist()))[:-1].encode()).hexdigest() if i < k else ""
        for i, k in zip(at, at[1:])]

    keys, links = _links(text, ids_a, ids_b, first_a, first_b)
    at = np.searchsorted(keys >> 2 * BITS, np.arange(len(texts) + 1))
    total = np.append(0, np.cumsum(links))
    lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in (keys & ((1 << 2 * BITS) - 1), links)]
    counts = [n_a, n_b, np.bincount(text, minlength=len(texts)), np.diff(total[at])]
    return [*(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), *lists]


def _with_counts(pairs: DataFrame, counts: DataFrame, max_broadcast: int) -> DataFrame:
    """Add the corpus-wide columns of ``counts`` to each pair of a text.

    Up to ``max_broadcast`` pairs are sent to all tasks. If there are more, these are the commonest
    ones, and only texts' rarer pairs are shuffled.
    """
    if counts.count() <= max_broadcast:
        return pairs.join(F.broadcast(counts), "pair")
    common = counts.orderBy(F.desc("docs"), "pair").limit(max_broadcast)
    met = pairs.join(F.broadcast(common), "pair", "left")
    rare = met.where("docs is null").select(*pairs.columns).join(counts.hint("shuffle_hash"), "pair")
    return met.where("docs is not null").unionByName(rare)


def align_tokens(docs: DataFrame, rank_file: str, model_file: str, max_broadcast: int = 1_000_000) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id``, ``text``) in two vocabularies.

    Side a is a byte-level BPE (``rank_file``) of the text after a space, side b a sentencepiece
    model (``model_file``), which adds that space itself. Tokens are linked if they share a group.
    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of
    ids is in as many texts of the corpus as any pair with that id of side a), ``count_sum`` (over
    all links, in how many texts their pair is linked) and ``groups_sha256`` of ``a1,a2|b1;a3|b2``.

    A text that is null, empty or not given back exactly by both sides has no tokens: zeros and ''.
    Repeated rows count each; other columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            columns = [batch.column("doc_id"), *_align(batch.column("text").to_pylist(), rank_file, model_file)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])

    aligned = docs.select("doc_id", "text").mapInArrow(run, ALIGNED)
    aligned = written(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    same_a = Window.partitionBy(F.shiftright("pair", BITS))
    counts = written(counts.withColumn("best", F.col("docs") == F.max("docs").over(same_a)), "alignment-counts")
    pairs = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("links"))))
    sums = _with_counts(pairs, counts, max_broadcast).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256")
