"""Exact copies, whitened vectors and aligned tokens against plain-Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from textmill.llm.alignment import align_tokens, shared_ends
from textmill.llm.content_sort import find_exact_copies
from textmill.llm.packing import pack_texts
from textmill.llm.whitening import whiten

ODD = [None, "", " ", " \n\t", "one", " one", "Über  Straße", "Über\tStraße", "é", "é", "x " * 40_000, "x\n" * 40_000]


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_exact_copies(documents, ranges):
    rng = random.Random(1)
    long = "the same beginning of many texts " * 9
    texts = [*ODD, *(long + str(rng.randint(0, 30)) for _ in range(120)), *["copied  everywhere"] * 100, *["copied everywhere"] * 100]
    ids = [*range(len(texts))]
    rng.shuffle(ids)
    ids[20], ids[200] = None, -5
    rows = find_exact_copies(documents(texts, ids), ranges).collect()
    groups = defaultdict(list)
    for i, text in zip(ids, texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter()
    for text, own in groups.items():
        keep = min(i for i in own if i is not None)
        expected.update((i, keep, len(own), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in own)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows) == expected


def test_one_of_repeated_rows_is_kept(documents):
    rows = find_exact_copies(documents(["same"] * 50 + ["other"] * 3, [7] * 50 + [None] * 3), 9).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == {
        (7, 7, 50, True): 1, (7, 7, 50, False): 49, (None, None, 3, True): 1, (None, None, 3, False): 2}
    assert find_exact_copies(documents(["x"]).limit(0)).count() == 0


def vectors(spark, rows):
    table = [(i, None if v is None else [None if x is None else float(x) for x in v], "mine") for i, v in rows]
    return spark.createDataFrame(table, "vec_id bigint, embedding array<float>, n string").repartition(5)


def test_whitening(spark):
    rng = np.random.default_rng(2)
    # The sixth dimension is the sum of two others and the last one never changes.
    base = (rng.normal(size=(900, 5)) * [3, 1, 0.5, 0.2, 0.001]).astype(np.float32)
    full = np.concatenate([base, base[:, :1] + base[:, 1:2], np.full((900, 1), 4, np.float32)], 1).astype(np.float32)
    full[100:400] = full[0]
    odd = [(-1, None), (-2, []), (-3, [1, 2]), (-4, [*full[0][:6], None]), (-5, [*full[0][:6], np.nan]), (-6, [*full[0][:6], -np.inf])]
    rows = whiten(vectors(spark, [*enumerate(full), (None, full[1]), *odd]), 8).toPandas()
    x = np.floor(1024 * np.concatenate([full, full[1:2]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    k = rows.component.max()
    assert 5 <= k <= 6 and len(rows) == n * k and set(rows.n) == {n}
    deviation = {i: sum(int(v) ** 2 for v in n * row - sums) for i, row in enumerate(x)}
    for component, own in rows.dropna(subset="vec_id").groupby("component"):
        own = own.set_index("vec_id").sort_index()
        expected = ((x - sums / n) @ directions[:, component - 1] / np.sqrt(values[component - 1]))[:-1]
        sign = np.sign(expected @ own.whitened)
        assert np.allclose(own.whitened * sign, expected, atol=1e-7)
        assert np.allclose(own.explained, values[component - 1] / values.sum(), rtol=1e-8)
        assert own.deviation.to_dict() == {i: deviation[i] for i in range(len(full))}
    assert rows.identity_error.max() < 1e-9


def test_whitening_without_spread(spark):
    assert whiten(vectors(spark, [(1, [1, 2])])).count() == 0
    assert whiten(vectors(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    assert whiten(vectors(spark, [(1, None)])).count() == 0
    # Exact sums beyond 64 bits are null, everything else stays.
    far = whiten(vectors(spark, [(i, [i * 1e9, 0]) for i in range(4)])).collect()
    assert len(far) == 4 and all(r.deviation is None and abs(r.explained - 1) < 1e-9 for r in far)


def test_shared_ends_of_every_piece_size():
    rng = np.random.default_rng(3)
    for n, m in ((0, 5), (1, 1), (40, 60), (300, 20)):
        a, b = (np.unique(rng.integers(1, 200, size)) for size in (n, m))
        for piece in (1, 2, 3, 7, 1000):
            assert shared_ends(a, b, piece).tolist() == sorted({*a.tolist()} & {*b.tolist()})


def python_groups(text, byte_level, pieces):
    """Groups of ids as lists, token by token."""
    spelled = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in spelled.values())}
    a = byte_level.encode(" " + text, add_special_tokens=False)
    sides = [
        [(i, bytes(spelled[c] for c in name)) for i, name in zip(a.ids, a.tokens)],
        [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, {}
        for i, data in side:
            at += len(data)
            own[at] = i
        ends.append(own)
    groups, now = [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for side in (0, 1):
            if at in ends[side]:
                now[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


@pytest.mark.parametrize("max_broadcast", [1_000_000, 5])
def test_aligned_tokens(documents, max_broadcast):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_level.encode_special_tokens = True
    texts = [
        *ODD[:10], "a ▁ b", "</s> <|endoftext|> is text", "The quick brown fox jumps.", "The quick brown fox jumps.", "internationalisation \U0001f642\U0001f469‍\U0001f52c 中文字",
        "ภาษา" * 300, "    deep\n\n\n\tindent  \r\n", "x" * 3000, "ab1" * 999]
    groups = [python_groups(x, byte_level, pieces) if x else [] for x in texts]
    links = [Counter((a, b) for own in g for a in own[0] for b in own[1]) for g in groups]
    docs = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    rows = {r.doc_id: r for r in align_tokens(documents(texts), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", max_broadcast).collect()}
    assert len(rows) == len(texts)
    for i, (own, met) in enumerate(zip(groups, links)):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert tuple(rows[i])[1:] == (
            sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), met.total(),
            sum(n for (a, b), n in met.items() if docs[a, b] == best[a]), sum(n * docs[pair] for pair, n in met.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if own else ""), texts[i]


def test_very_long_runs_of_blanks(documents):
    folder = os.environ["TOKENIZER_DIR"]
    text = "before" + " " * 2_000_000 + "after <|endoftext|>"
    known = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = pack_texts(documents([text, "short"]), f"{folder}/byte_bpe_50k.tiktoken").where("doc_id = 0").orderBy("start").toPandas()
    assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*known.encode(text, add_special_tokens=False).ids, 0]
    row = align_tokens(documents([text, None]), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").where("doc_id = 0").first()
    assert row.n_a > 2_000_000 and row.n_b > 1000 and row.n_links >= row.n_a
