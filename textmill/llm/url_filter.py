"""Allow or block URLs by rules and, where none fits, by a logistic regression.

The regression reads hashed runs of three to five characters of host and path, so it knows
parts of names that it has not seen whole. It is trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.words import byte_grams, chunks

BITS = 18
SIZES = range(3, 6)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` with its subdomains and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path without query and fragment; both empty for no URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hashed runs of each URL, and where those of each begin."""
    # Marks show where a name begins and ends; a path's runs differ from a host's by its slash.
    joined = pc.binary_join_element_wise("^", hosts, "$", paths, "$", "")
    grams = byte_grams(joined, SIZES)
    return (grams.hashes >> np.uint64(64 - BITS)).astype(np.int64), grams.first


def _logit(weights: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean weight of a URL's runs, scaled by their root, so long URLs weigh little more."""
    total = np.concatenate([[0.0], np.cumsum(weights[places])])
    n = np.maximum(np.diff(first), 1)
    return weights[-1] + (total[first[1:]] - total[first[:-1]]) / np.sqrt(n)


def fit_urls(hosts: list[str], paths: list[str], blocked: list[bool], passes: int = 300, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of all places and, last, the bias, by gradient descent on all labelled URLs."""
    places, first = _features(pa.array(hosts, pa.string()), pa.array(paths, pa.string()))
    weights, wanted = np.zeros((1 << BITS) + 1), np.array(blocked, float)
    n = np.diff(first)
    for _ in range(passes if len(wanted) else 0):
        wrong = 1 / (1 + np.exp(-np.clip(_logit(weights, places, first), -30, 30))) - wanted
        slope = np.bincount(places, np.repeat(wrong / np.sqrt(np.maximum(n, 1)), n), len(weights))
        slope[-1] = wrong.sum()
        weights -= rate * (slope / len(wanted) * 10 + decay * weights)
    return weights


def _score(weights: np.ndarray, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "path"):
            logit = _logit(weights, *_features(batch.column("host"), batch.column("path")))
            score = pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), score], [*keep, "score"])

    return run


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[UrlRule], key: str = "page_id", max_labelled: int = 50_000) -> DataFrame:
    """A verdict for the ``url`` of every row of ``pages``.

    ``labelled`` has ``url`` and ``blocked``; at most ``max_labelled`` rows are used, chosen by a
    hash of the URL. ``rules`` is a short list; of those that fit a URL, the longest wins.
    Returns ``key``, ``host``, ``path``, ``rule`` (host and path of the rule, or null),
    ``verdict`` and ``score`` (how likely the regression would block). A null URL, or one without
    ``://``, has an empty host and path and only the regression's bias to go by.
    """
    host, path = host_and_path(F.col("url"))
    known = labelled.filter("url is not null and blocked is not null").orderBy(F.xxhash64("url"), "url").limit(max_labelled)
    known = known.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("boolean").alias("blocked")).toPandas()
    weights = fit_urls(known["host"].tolist(), known["path"].tolist(), known["blocked"].tolist())

    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    keep = [key, "host", "path"]
    kind = pages.schema[key].dataType.simpleString()
    scored = rows.mapInArrow(_score(weights, keep), f"`{key}` {kind}, host string, path string, score double")
    rule = verdict = F.lit(None).cast("string")
    for x in sorted(rules, key=lambda x: (len(x.host + x.path), x)):
        fits = ((F.col("host") == x.host) | F.col("host").endswith(f".{x.host}")) & F.col("path").startswith(x.path)
        rule = F.when(fits, x.host + x.path).otherwise(rule)
        verdict = F.when(fits, x.verdict).otherwise(verdict)
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(*keep, rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"), "score")
