"""A factorization machine over hashed terms that scores texts for toxicity.

``logit = b + sum(w_i x_i) + sum over pairs i < j of <v_i, v_j> x_i x_j`` where ``x_i`` says
that a text holds term ``i``. The pair part learns that an insult together with a mention of a
group weighs more than both alone. Terms are hashed to a fixed number of places, so the model
has the same size for any corpus and is sent to every task; each text is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.words import ALPHANUMERIC, chunks, words

BITS = 20


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability for each text; the terms of text ``i`` are ``terms[first[i]:first[i + 1]]``."""
        rows = np.concatenate([self.weights[terms, None], self.factors[terms]], 1)
        sums = _sums(rows, first)
        squares = _sums(np.square(rows[:, 1:]).sum(1, keepdims=True), first)[:, 0]
        logit = self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(1) - squares)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text, 0 for a text without any."""
    out = np.zeros((len(first) - 1, rows.shape[1]))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(rows, first[full], 0, np.float64)
    return out


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct terms of each text, and where those of each text begin."""
    found = words(texts, ALPHANUMERIC, lower=True)
    keys = np.unique((found.text_of_word() << BITS).astype(np.uint64) | found.hashes >> np.uint64(64 - BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(keys >> np.uint64(BITS), np.arange(len(texts) + 1))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        terms, first = text_terms(batch.column("text"))
        rows = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "terms"])


def _evidence(held: np.ndarray, toxic: np.ndarray, share: float, doubt: float = 10.0) -> np.ndarray:
    """How much a term says about the label: the fourth power of how far it shifts the log odds.

    ``held`` texts have the term, ``toxic`` of them toxic; ``doubt`` texts of the usual ``share`` are
    added to both, so a term seen twice says little and one seen ten times in toxic texts a lot.
    """
    yes, no = toxic + doubt * share, held - toxic + doubt * (1 - share)
    return np.log(yes / no * (1 - share) / share) ** 4


def fit(terms: list[np.ndarray], labels: np.ndarray, n_factors: int = 4, passes: int = 10, rate: float = 0.1, decay: float = 1e-3, seed: int = 7) -> Machine:
    """Fit by AdaGrad on small batches.

    Every term of two or more texts takes part. Its value is its evidence instead of 1, so the many
    words that occur anywhere barely move the model and can't learn single texts by heart.
    """
    rng = np.random.default_rng(seed)
    size, n, n_toxic = 1 << BITS, len(terms), float(labels.sum())
    share = (n_toxic + 0.5) / (n + 1)
    flat, length = np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64), np.array([len(x) for x in terms], np.int64)
    text = np.repeat(np.arange(n), length)
    held, toxic = np.bincount(flat, minlength=size), np.bincount(flat, labels[text], size)
    known = np.flatnonzero(held >= 2)
    value = _evidence(held[known], toxic[known], share)[:, None]
    place = np.full(size, -1)
    place[known] = np.arange(len(known))
    text, flat = text[place[flat] >= 0], place[flat][place[flat] >= 0]
    first = np.searchsorted(text, np.arange(n + 1))
    model = np.concatenate([np.zeros((len(known), 1)), rng.normal(0, 0.05, (len(known), n_factors))], 1)
    seen, bias, bias_seen = np.full(model.shape, 1e-6), float(np.log(share / (1 - share))), 1e-6
    for _ in range(passes if len(known) else 0):
        for own in np.array_split(rng.permutation(n), max(1, n // 64)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in own])
            ends = np.concatenate([[0], np.cumsum(first[own + 1] - first[own])])
            i, row = flat[at], np.repeat(np.arange(len(own)), np.diff(ends))
            rows = model[i] * value[i]
            sums = _sums(rows, ends)
            squares = _sums(np.square(rows[:, 1:]).sum(1, keepdims=True), ends)[:, 0]
            logit = bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(1) - squares)
            wrong = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[own]
            step = np.concatenate([np.ones((len(i), 1)), sums[row, 1:] - rows[:, 1:]], 1) * wrong[row, None] * value[i]
            here, where = np.unique(i, return_inverse=True)
            slope = np.stack([np.bincount(where, step[:, k], len(here)) for k in range(model.shape[1])], 1) + decay * model[here]
            seen[here] += slope**2
            model[here] -= rate * slope / np.sqrt(seen[here])
            bias_seen += wrong.sum() ** 2
            bias -= rate * wrong.sum() / np.sqrt(bias_seen)
    out = np.zeros((size, 1 + n_factors), np.float32)
    out[known] = model * value
    return Machine(bias, out[:, 0], out[:, 1:])


def _score(machine: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = machine.score(*text_terms(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def learn(docs: DataFrame, labels: DataFrame, teaches: Column, max_rows: int = 20_000) -> Machine:
    """Fit on at most ``max_rows`` labelled texts, taken in the order of a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a text with several labels is toxic if one
    says so; null ids and labels teach nothing. ``teaches`` chooses rows by their ``doc_id``.
    """
    chosen = labels.filter(teaches & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # A side of at most max_rows rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    table = rows.mapInArrow(_terms, "label double, terms array<int>").limit(max_rows).toArrow()
    terms = [x.values.to_numpy() for x in table["terms"]]
    return fit(terms, table["label"].to_numpy())


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``.

    Only ``text`` is looked at. A text that is null, empty or without a known term gets the
    score of the bias alone. Repeated rows stay; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(machine), "doc_id bigint, score double")
