"""Spark jobs against plain-Python versions on generated lines with awkward characters."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.lines import line_df
from textmill.operators import numbers, recommend, text, weather

SEPARATORS = " \t\r\f"
ODD = ["\x0b", "\xa0", "é", "é", "中文", ",", "-", "+", "0", "7", "x"]


def random_lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    pieces = ["red", "Red", "fox", "42", "-7", "+3", "007", "1.5"] + ODD
    lines = []
    for _ in range(n):
        parts = [rng.choice(pieces) for _ in range(rng.randint(0, 8))]
        line = ""
        for p in parts:
            line += rng.choice(SEPARATORS) * rng.randint(0, 2) + p
        lines.append(line + rng.choice(["", " ", "\t"]))
    return lines


def python_tokens(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def test_word_count_matches_python(spark):
    lines = random_lines(1, 3000)
    expected = Counter(t for line in lines for t in python_tokens(line))
    got = {r.word: r.n for r in text.word_count(line_df(spark, lines)).collect()}
    assert got == dict(expected)


def python_int(token: str):
    if re.fullmatch(r"[+-]?[0-9]+", token):
        value = int(token)
        if -(2**63) <= value < 2**63:
            return value
    return None


def test_number_parsing_matches_python(spark):
    lines = random_lines(2, 3000) + ["9223372036854775807", "-9223372036854775808", "9223372036854775808"]
    good, bad = [], []
    for line in lines:
        values = [python_int(t) for t in python_tokens(line)]
        if any(v is None for v in values):
            bad.append(line)
        else:
            good.append(sum(values))
    df = line_df(spark, lines)
    assert sorted(r.line_sum for r in numbers.line_sums(df).collect()) == sorted(good)
    assert numbers.malformed_number_lines(df).count() == len(bad)


def random_weather(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        year = str(rng.choice([1990, 1991, 1992]))
        sign = rng.choice("+- 1")
        digits = rng.choice(["9999", f"{rng.randint(0, 600):04d}", "00a1"])
        quality = rng.choice(["0", "1", "2", "4", "5", "9", "A", ""])
        line = "0" * 15 + year + "0" * 68 + sign + digits + quality + "0" * rng.choice([0, 0, 12])
        out.append(line[: rng.choice([len(line), len(line), 91, 60])])
    return out


def python_weather(line: str):
    digits = line[88:92]
    if len(line) < 92 or not re.fullmatch(r"[0-9]{4}", digits):
        return None
    value = -int(digits) if line[87] == "-" else int(digits)
    return line[15:19], value, (line[92] if len(line) > 92 else None)


def test_weather_statistics_match_python(spark):
    lines = random_weather(3, 4000)
    parsed = [p for p in map(python_weather, lines) if p]
    present, passing = defaultdict(list), defaultdict(list)
    for year, t, q in parsed:
        if abs(t) != 9999:
            present[year].append(t)
        if t != 9999 and q in ("0", "1", "4", "5", "9"):
            passing[year].append(t)

    def trunc_mean(values):
        total = sum(values)
        return abs(total) // len(values) * (1 if total >= 0 else -1)

    recs = weather.weather_records(line_df(spark, lines))
    maxima = {r.year: r.max_temperature for r in weather.max_temperature(weather.present_readings(recs)).collect()}
    means = {r.year: r.avg_temperature for r in weather.truncated_mean(weather.present_readings(recs)).collect()}
    qmeans = {r.year: r.avg_temperature for r in weather.truncated_mean(weather.quality_readings(recs)).collect()}
    assert maxima == {y: max(v) for y, v in present.items()}
    assert means == {y: trunc_mean(v) for y, v in present.items()}
    assert qmeans == {y: trunc_mean(v) for y, v in passing.items()}


def test_recommendation_matches_python(spark):
    rng = random.Random(4)
    rows = [(rng.randint(1, 30), rng.choice([1, 2, 3, 7, 7, 7, 11, 12]), rng.randint(1, 10) / 2) for _ in range(300)]
    lines = [f"{u},{i},{r}" for u, i, r in rows]
    m = Counter((u, i) for u, i, _ in rows)
    items_of = defaultdict(dict)
    for (u, i), k in m.items():
        items_of[u][i] = k
    cooc = Counter()
    for per_user in items_of.values():
        for i, a in per_user.items():
            for j, b in per_user.items():
                cooc[(i, j)] += a * b
    best = {}
    for u, i, r in rows:
        best[(u, i)] = max(best.get((u, i), r), r)
    scores = Counter()
    for (u, i), r in best.items():
        for (a, j), n in cooc.items():
            if a == i:
                scores[(u, j)] += r * n
    recs = recommend.rating_records(line_df(spark, lines, "recommend/u00.csv"))
    got_cooc = {(r.item_id, r.other_item_id): r.n for r in recommend.cooccurrence(recs).collect()}
    got_scores = {(r.user_id, r.item_id): r.score for r in recommend.recommend(recs).collect()}
    assert got_cooc == dict(cooc)
    assert got_scores == dict(scores)
