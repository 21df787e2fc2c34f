"""Find passages of benchmark items in texts by a prefix-filtered containment join.

The sets are an item's windows: all runs of ``window`` words (or the whole item, if shorter).
A text holds a window only if it holds each of the window's shingles, so it is enough to look
for one of them. Shingles are ordered by how often the texts hold them, and each window is
looked up by its rarest one. Where a text has that shingle, the window must fit between the
text's ends around it (bounds of length and position); then all its words are compared.

The texts are read twice, once to count shingles of the benchmark and once to join, and never
shuffled. Tasks get the benchmark in blocks of at most about ``block_windows`` windows; a larger
benchmark only means more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.llm.words import ALPHANUMERIC, Words, chunks, shingles, words

SHINGLE = 5
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
])


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = words(batch.column("text"), ALPHANUMERIC, lower=True)
            rows = []
            for item, begin, end in zip(batch.column("item_id").to_pylist(), found.first, found.first[1:]):
                own = found.hashes[begin:end].view(np.int64)
                rows += [(item, own[i : i + size].tolist()) for i in range(max(len(own) - size, 0) + bool(len(own)))]
            if rows:
                ids, runs = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, pa.list_(pa.int64()))], ["item_id", "words"])

    return run


class Index:
    """Windows of one block, by the hash of the shingle that each is looked up by."""

    def __init__(self, rows: pa.Table, size: int):
        runs = rows["words"].to_pylist()
        self.length = np.array([len(x) for x in runs], np.int64)
        self.words = np.zeros((len(runs), size), np.uint64)
        for i, run in enumerate(runs):
            self.words[i, : len(run)] = np.array(run, np.int64).view(np.uint64)
        items = rows["item_ids"].to_pylist()
        self.items = np.array([x for own in items for x in own], np.int64)
        self.first_item = np.concatenate([[0], np.cumsum([len(x) for x in items])]).astype(np.int64)
        # Shingles of each window: those of its own length if it has fewer words than a shingle.
        self.shingle_size = np.minimum(self.length, SHINGLE)
        self.sizes = sorted(set(self.shingle_size.tolist()))
        window, place, value = [], [], []
        for n in self.sizes:
            own = np.flatnonzero(self.shingle_size == n)
            flat = Words(np.concatenate([self.words[i, : self.length[i]] for i in own]), np.concatenate([[0], np.cumsum(self.length[own])]))
            runs_of = shingles(flat, n)
            text = runs_of.text_of_word()
            window.append(own[text])
            place.append(np.arange(len(text)) - runs_of.first[text])
            value.append(runs_of.hashes)
        self.window, self.place, self.value = map(np.concatenate, (window, place, value))
        self.distinct = np.unique(self.value)

    def order_by(self, counts: np.ndarray) -> None:
        """Keep of each window only its rarest shingle."""
        often = counts[np.searchsorted(self.distinct, self.value)]
        order = np.lexsort((self.place, often, self.window))
        order = order[np.concatenate([[True], np.diff(self.window[order]) > 0])]
        order = order[np.argsort(self.value[order], kind="stable")]
        self.window, self.place, self.value = self.window[order], self.place[order], self.value[order]
        self.distinct, first = np.unique(self.value, return_index=True)
        self.first = np.append(first, len(order))

    def look_up(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that hold a known shingle, and which."""
        at = np.searchsorted(self.distinct, values)
        at[at == len(self.distinct)] = 0
        held = np.flatnonzero(self.distinct[at] == values)
        return held, at[held]

    def find(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows in the texts, and the word at which each begins."""
        windows, begins = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n in self.sizes:
            runs = shingles(found, n)
            held, known = self.look_up(runs.hashes)
            text = np.searchsorted(runs.first, held, "right") - 1
            times = self.first[known + 1] - self.first[known]
            entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
            text, window = np.repeat(text, times), self.window[entry]
            begin = np.repeat(held, times) - runs.first[text] + found.first[text] - self.place[entry]
            fits = (begin >= found.first[text]) & (begin + self.length[window] <= found.first[text + 1])
            window, begin = window[fits], begin[fits]
            for k in range(self.words.shape[1]):
                long = self.length[window] > k
                same = ~long
                same[long] = found.hashes[begin[long] + k] == self.words[window[long], k]
                window, begin = window[same], begin[same]
            windows.append(window)
            begins.append(begin)
        return np.concatenate(windows), np.concatenate(begins)


def _count(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.distinct), np.int64)
        for batch in chunks(batches):
            found = words(batch.column("text"), ALPHANUMERIC, lower=True)
            for n in index.sizes:
                counts += np.bincount(index.look_up(shingles(found, n).hashes)[1], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["shingle", "n"])

    return run


def _spans(begin: np.ndarray, end: np.ndarray) -> list[dict]:
    """Union of spans as separate ones in order."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    return [{"start": a, "end": b} for a, b in zip(begin[new].tolist(), end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist())]


def _join(index: Index | None, out: list[str], kinds: list[pa.DataType]):
    """Add what a block of windows finds to what earlier blocks have found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = words(batch.column("text"), ALPHANUMERIC, lower=True)
            n = len(batch)
            earlier = "hits" in batch.schema.names
            hits = batch.column("hits").to_pylist() if earlier else [[] for _ in range(n)]
            items = batch.column("item_ids").to_pylist() if earlier else [[] for _ in range(n)]
            if index is not None:
                window, begin = index.find(found)
                text = np.searchsorted(found.first, begin, "right") - 1
                order = np.argsort(text, kind="stable")
                window, begin, text = window[order], begin[order], text[order]
                for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else []:
                    i = int(text[part[0]])
                    start = np.concatenate([begin[part] - found.first[i], [x["start"] for x in hits[i]]]).astype(np.int64)
                    end = np.concatenate([begin[part] - found.first[i] + index.length[window[part]], [x["end"] for x in hits[i]]]).astype(np.int64)
                    hits[i] = _spans(start, end)
                    own = [index.items[index.first_item[w] : index.first_item[w + 1]] for w in np.unique(window[part])]
                    items[i] = np.unique(np.concatenate([*own, np.array(items[i], np.int64)])).tolist()
            made = {"n_words": np.diff(found.first), "hits": hits, "item_ids": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[k], kind) if k in made else batch.column(k) for k, kind in zip(out, kinds)], out)

    return run


def find_items(docs: DataFrame, items: DataFrame, keep: list[str], window: int = 13, block_windows: int = 400_000) -> DataFrame:
    """Find every window of ``items`` (``item_id``, ``text``) in every whole text of ``docs``.

    Words are runs of letters, ASCII digits and characters beyond ASCII, lower-cased (A-Z).
    Returns a row for each row of ``docs`` with its columns ``keep`` and ``n_words``, ``hits``
    (spans of words, end exclusive, inside windows of items) and ``item_ids`` (each once,
    ascending); columns of ``docs`` that have these names give way. A null text has no words.
    Items without words match nothing; rows of one ``item_id`` are one item; an item without an
    id counts for ``hits`` only. With no items nothing is hit.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    keep = [k for k in keep if k not in FOUND.names]
    listed = items.select("item_id", "text").mapInArrow(_windows(window), "item_id bigint, words array<bigint>")
    total = listed.count()
    blocks = max(1, -(-total // block_windows))
    text = docs.select("text")
    out = docs.select(*dict.fromkeys([*keep, "text"]))
    for block in range(blocks):
        # A window lies in one block with all its items, and a block has a bounded number of windows.
        rows = listed.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).toArrow()
        index = None
        if rows.num_rows:
            index = Index(rows, window)
            counted = text.mapInArrow(_count(index), "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
            counts = np.zeros(len(index.distinct), np.int64)
            counts[counted["shingle"].to_numpy(np.int64)] = counted["n"]
            index.order_by(counts)
        names = [*(k for k in out.columns if k not in FOUND.names and (k in keep or block < blocks - 1)), *FOUND.names]
        schema = T.StructType([FOUND[k] if k in FOUND.names else out.schema[k] for k in names])
        out = out.mapInArrow(_join(index, names, [to_arrow_type(f.dataType) for f in schema]), schema)
    return out
