"""A class-based bigram language model (Brown et al.) with classes found by exchange.

``P(w | v) = P(class(w) | class(v)) * P(w | class(w))``. Frequent words are moved between
classes, pass by pass, to where their neighbours on both sides are likeliest. A word is
frequent if it was seen ``min_count`` times, so their number grows with the corpus, up to the
``max_words`` commonest: tables about them can be sent to every task. Rarer words form
classes by their count (1, 2-3, 4-7, ...), and words never seen are a class of their own. How
likely these classes are is learned by leaving out one occurrence at a time: a word seen once
counts as unseen there. Hence every probability is above 0, and those of all words, with one
place for all unseen ones, sum to 1.

Texts are turned once into blocks of about ``BLOCK_BYTES``. Only the distinct words of each
block travel, to be counted and to bring their counts back, so a word of a third of all texts
is one row for each block. The neighbours of each word are gathered once; after that, a pass of
the exchange only reads them and shuffles nothing but counts of classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.tables import written
from textmill.llm.words import NOT_BLANK, buffers, chunks, words

BLOCK_BYTES = 8 << 20
END = np.uint64(0x5EED)
#: Classes 0-63 hold rare words: 0 those never seen, b those seen 2**(b-1) to 2**b - 1 times.
BANDS = 64
#: A word's place in its block and what is told about it are one number: place * TOLD + told + RANKS.
TOLD, RANKS = 1 << 40, 1 << 16

BLOCKS = "ids array<bigint>, held_out array<boolean>, sizes array<int>, vocabulary array<bigint>, seen array<int>, tokens binary"
SYMBOLS = "ids array<bigint>, held_out array<boolean>, sizes array<int>, known array<bigint>, base array<double>, rare array<double>, symbols binary, falls binary"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row whose value is the whole array."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _values(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _pressed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed with equal bytes of all numbers side by side."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpressed(data: pa.Buffer, n: int) -> np.ndarray:
    by_place = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(by_place.T).view("<i4").ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their distinct words, how often training texts hold each, and all
    tokens as positions in that list. Each text ends with the token END."""

    def block() -> pa.RecordBatch:
        held, sizes = np.concatenate(part["held"]), np.concatenate(part["sizes"])
        vocabulary, tokens, n = np.unique(np.concatenate(part["tokens"]), return_inverse=True, return_counts=True)
        # Common words get small numbers, which compress best.
        order = np.argsort(-n, kind="stable")
        vocabulary, tokens = vocabulary[order], np.argsort(order)[tokens]
        seen = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(vocabulary))
        arrays = [
            _lists(pa.concat_arrays(part["ids"]), pa.int64()), _lists(held, pa.bool_()),
            _lists(sizes, pa.int32()), _lists(vocabulary.view(np.int64), pa.int64()),
            _lists(seen, pa.int32()), pa.array([_pressed(tokens)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(arrays, ["ids", "held_out", "sizes", "vocabulary", "seen", "tokens"])

    part, size = {"ids": [], "held": [], "sizes": [], "tokens": []}, 0
    for batch in chunks(batches):
        found = words(batch.column("text"), NOT_BLANK, lower=True)
        first, n = found.first, len(batch)
        tokens = np.full(len(found.hashes) + n, END)
        tokens[np.arange(len(found.hashes)) + found.text_of_word()] = found.hashes
        part["ids"].append(batch.column("doc_id"))
        part["held"].append(batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool))
        part["sizes"].append(np.diff(first) + 1)
        part["tokens"].append(tokens)
        size += int(buffers(batch.column("text"))[1][-1])
        if size >= BLOCK_BYTES:
            yield block()
            part, size = {k: [] for k in part}, 0
    if part["ids"]:
        yield block()


def _band(counts: np.ndarray) -> np.ndarray:
    """0 for 0, else 1 + floor(log2(count))."""
    return np.frexp(counts.astype(np.float64))[1]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each text's values; every text has at least one."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _symbols(frequent_counts: np.ndarray, band_tokens: np.ndarray, total: int, distinct: int):
    """Replace words by small numbers: the class of a rare word, or BANDS + the rank of a
    frequent one. ``told`` has the count of each rare word, and -1 - rank of each frequent one.
    All that depends on a rare word itself is summed up for each text."""
    count_of = np.append(frequent_counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sizes, held = _values(batch.column("sizes"), i), _values(batch.column("held_out"), i)
                tokens = _unpressed(batch.column("tokens")[i].as_buffer(), int(sizes.sum()))
                told = _values(batch.column("told"), i) % TOLD - RANKS
                common = told < 0
                rank = np.where(common, -1 - told, len(frequent_counts))
                counts = np.where(common, count_of[rank], told)
                band = _band(counts)
                rare = np.where(common | (counts == 0), 0, np.log10(np.maximum(counts, 1) / np.maximum(band_tokens[band], 1)))
                base = np.log10((counts + 1) / (total + distinct + 1))
                seen_as = np.where(common, BANDS + rank, band)
                # With one occurrence left out, a rare word falls at most one class lower: a bit for each token.
                falls = ~common & (_band(np.maximum(counts - 1, 0)) < band)
                symbols = seen_as.astype("<u2")[tokens]
                arrays = [
                    batch.column("ids").slice(i, 1), batch.column("held_out").slice(i, 1), batch.column("sizes").slice(i, 1),
                    _lists(_sums((counts > 0)[tokens].astype(np.int64), sizes), pa.int64()),
                    _lists(_sums(base[tokens], sizes), pa.float64()), _lists(_sums(rare[tokens], sizes), pa.float64()),
                    pa.array([symbols.tobytes()], pa.binary()), pa.array([np.packbits(falls[tokens]).tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["ids", "held_out", "sizes", "known", "base", "rare", "symbols", "falls"])

    return run


def _stream(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of a block's texts, and what each token is scored as."""
    return _values(batch.column("sizes"), i), np.frombuffer(batch.column("symbols")[i].as_buffer(), "<u2")


def _before(symbols: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The symbol before each token; a text begins after an end."""
    before = np.roll(symbols, 1)
    before[np.cumsum(sizes) - sizes] = end
    return before


def _pairs(end: int, keep: int = 1 << 20):
    """Counts of neighbouring symbols in training texts, added up within a task. A pair is one
    number of 32 bits, the first symbol in the upper half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int32)), pa.array(counts)], ["pair", "n"])

        for batch in batches:
            for i in range(len(batch)):
                sizes, seen_as = _stream(batch, i)
                # What each token teaches.
                left_out = seen_as - np.unpackbits(np.frombuffer(batch.column("falls")[i].as_buffer(), np.uint8), count=len(seen_as))
                taught = np.repeat(~_values(batch.column("held_out"), i).astype(bool), sizes)
                before = _before(seen_as, sizes, end)[taught].astype(np.uint32)
                more, n = np.unique(before << np.uint32(16) | left_out[taught], return_counts=True)
                keys, where = np.unique(np.concatenate([keys, more]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(keys)).astype(np.int64)
                if len(keys) > keep:
                    yield out()
                    keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield out()

    return run


def _entropy(table: np.ndarray) -> float:
    """Log-likelihood of the class bigrams, up to a constant of the words."""
    log = lambda x: float(np.sum(x * np.log(np.maximum(x, 1))))
    return log(table) - log(table.sum(0)) - log(table.sum(1))


def _entries(near: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, side (0 after the word, 1 before it), symbol and count of all neighbours in a batch."""
    values = near.flatten().to_numpy()
    return np.repeat(np.arange(len(near)), np.diff(near.offsets.to_numpy())), values >> 16 & 1, values & 0xFFFF, values >> 17


def _likeliest(classes: np.ndarray, to: np.ndarray, of: np.ndarray):
    """The class that fits each word's neighbours best."""
    gain = np.concatenate([to.T, of])[:, BANDS:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, side, other, n = _entries(batch.column("near"))
            counts = np.bincount((row * 2 + side) * len(to) + classes[other], n, len(batch) * len(gain))
            best = BANDS + (counts.reshape(len(batch), -1) @ gain).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best)], ["word", "class"])

    return run


def _class_pairs(classes: np.ndarray, size: int):
    """How often one class follows another, added up within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size)
        for batch in batches:
            row, side, other, n = _entries(batch.column("near"))
            pair = classes[batch.column("word").to_numpy()[row]] * size + classes[other]
            counts += np.bincount(pair, np.where(side == 0, n, 0), size * size)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair].astype(np.int64))], ["pair", "n"])

    return run


def exchange_classes(pairs: DataFrame, n_words: int, n_classes: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all symbols and the counts of neighbouring classes.

    ``pairs``: counts ``n`` of symbol ``a`` before ``b``. Frequent words begin in classes by
    rank. In each pass every second word goes to the class that makes its neighbours likeliest;
    a pass that makes the text less likely as a whole is undone and ends the search. A word's
    neighbours are one row, of two entries for each symbol at most. They are compared in
    Spark's tasks; the driver has a number for each word and pair of classes.
    """
    classes = np.concatenate([np.arange(BANDS), BANDS + np.arange(n_words) % n_classes])
    size = BANDS + n_classes
    # An entry is one number: the count, then a bit for the side, then 16 bits for the neighbour.
    entry = lambda word, other, side: F.struct(F.col(word).alias("word"), (F.col("n") * 2**17 + side * 2**16 + F.col(other)).alias("near"))
    near = written(
        pairs.select(F.explode(F.array(entry("a", "b", 0), entry("b", "a", 1))).alias("x"))
        .groupBy("x.word").agg(F.collect_list("x.near").alias("near")), "word-neighbours")

    def table(of: np.ndarray) -> np.ndarray:
        rows = near.mapInArrow(_class_pairs(of, size), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        return np.bincount(rows["pair"].to_numpy(np.int64), rows["n"], size * size).reshape(size, size)

    counts = table(classes)
    for turn in range(passes if n_words > n_classes else 0):
        smooth = counts + 0.1
        to, of = np.log(smooth / smooth.sum(1, keepdims=True)), np.log(smooth / smooth.sum(0))
        moving = near.where((F.col("word") >= BANDS) & ((F.col("word") - BANDS) % 2 == turn % 2))
        best = moving.mapInArrow(_likeliest(classes, to, of), "word bigint, class bigint").toPandas()
        moved = classes.copy()
        moved[best["word"].to_numpy(np.int64)] = best["class"]
        found = table(moved)
        if _entropy(found) < _entropy(counts):
            break
        classes, counts = moved, found
    return classes, counts


def _score(classes: np.ndarray, within: np.ndarray, follows: np.ndarray, end: int):
    """within: log10 of each frequent word's share of its class; follows: log10 of one class after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sizes, symbols = _stream(batch, i)
                score = follows[classes[_before(symbols, sizes, end)], classes[symbols]] + within[symbols]
                arrays = [
                    batch.column("ids")[i].values, batch.column("held_out")[i].values, pa.array(sizes.astype(np.int64)),
                    batch.column("known")[i].values, batch.column("base")[i].values,
                    pa.array(_sums(score, sizes) + _values(batch.column("rare"), i)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    return run


def score_texts(
    docs: DataFrame, held_out: Column, n_classes: int = 64, min_count: int = 8, max_words: int = 60_000, passes: int = 4, inertia: float = 20.0
) -> DataFrame:
    """Log10 probability of each text under a model learned from the texts not ``held_out``.

    Words are lower-cased (A-Z) and cut at ASCII blanks. ``inertia`` is the weight, in tokens,
    of a class's overall share against what was seen after the class before it. Words
    seen ``min_count`` times in training change classes by exchange, so their number grows with the
    corpus up to the ``max_words`` commonest: a word's place among them takes two bytes. Rarer
    words form classes by their count.

    Returns a row for each row of ``docs`` (which has ``doc_id`` and ``text``): ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts plus one alone), ``score``.
    A null text is empty and has only its end; a null ``held_out`` is false; repeated rows stay;
    other columns are ignored. Without any training text every token is certain and scores 0.
    """
    blocks = written(
        docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
        .mapInArrow(_encode, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "text-blocks")

    # A word has a row for each block at most, so no key outgrows its task.
    word = Window.partitionBy("word")
    spread = blocks.select("block", F.posexplode(F.arrays_zip("vocabulary", "seen")).alias("place", "x"))
    counted = spread.select("block", "place", F.col("x.vocabulary").alias("word"), F.col("x.seen").alias("seen")).select(
        "block", "place", "word", F.sum("seen").over(word).alias("n"),
        (F.row_number().over(word.orderBy("block")) == 1).alias("once"))
    # Only words that may be frequent are needed by name from here on.
    counted = written(counted.withColumn("word", F.when(F.col("n") >= min_count, F.col("word"))), "word-counts")
    once = counted.filter("once and n > 0")
    band = (F.floor(F.log2("n")) + 1).cast("int")
    bands = once.groupBy(band.alias("band")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total, distinct = int(bands["n"].sum()), int(bands["words"].sum())
    # At most max_words rows.
    frequent = once.filter(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(max_words).select("word", "n").toPandas()
    frequent["rank"] = np.arange(len(frequent))
    frequent_counts = frequent["n"].to_numpy(np.float64)
    band_tokens = np.zeros(BANDS + 1)
    band_tokens[bands["band"]] = bands["n"]
    np.subtract.at(band_tokens, _band(frequent_counts), frequent_counts)

    ranks = F.broadcast(docs.sparkSession.createDataFrame(frequent[["word", "rank"]], "word bigint, rank bigint"))
    told = counted.join(ranks, "word", "left").select(
        "block", (F.col("place").cast("long") * TOLD + F.coalesce(-1 - F.col("rank"), "n") + RANKS).alias("told"))
    by_block = told.groupBy("block").agg(F.sort_array(F.collect_list("told")).alias("told"))
    symbols = written(
        blocks.drop("vocabulary", "seen").join(by_block, "block").drop("block")
        .mapInArrow(_symbols(frequent_counts, band_tokens, total, distinct), SYMBOLS), "text-symbols")

    end = BANDS + int(frequent.loc[frequent["word"] == int(END), "rank"].max()) if (frequent["word"] == int(END)).any() else 0
    pairs = symbols.mapInArrow(_pairs(end), "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).select(
        F.shiftrightunsigned("pair", 16).cast("long").alias("a"), F.col("pair").bitwiseAND(0xFFFF).cast("long").alias("b"), "n")
    classes, counts = exchange_classes(pairs, len(frequent), n_classes, passes)

    used = counts.sum(0) > 0
    used[0] = True
    share = np.where(used, counts.sum(0) + 0.5, 0)
    share /= share.sum()
    follows = np.log10(np.maximum((counts + inertia * share) / (counts.sum(1, keepdims=True) + inertia), 1e-12))
    in_class = np.bincount(classes[BANDS:], frequent_counts, BANDS + n_classes)
    within = np.concatenate([np.zeros(BANDS), np.log10(frequent_counts / np.maximum(in_class[classes[BANDS:]], 1))])
    scored = symbols.select("ids", "held_out", "sizes", "known", "base", "rare", "symbols").mapInArrow(_score(classes, within, follows, end), SCORES)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
