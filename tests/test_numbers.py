from __future__ import annotations

import pytest

from tests.lines import line_df
from textmill.operators import numbers as ops


def totals(df):
    return [r.total for r in df.collect()]


def test_three_totals_agree(spark):
    lines = line_df(spark, ["1 2 3", "", "-4\t+5", "3 03 3000000000"])
    sums = sorted(tuple(r)[2] for r in ops.line_sums(lines).collect())
    assert sums == sorted([6, 0, 1, 3000000006])
    for fn in (ops.sum_numbers, ops.sum_by_line, ops.sum_by_frequency):
        assert totals(fn(lines)) == [3000000013]


def test_blank_lines_only(spark):
    lines = line_df(spark, ["", "   ", "\t"])
    assert totals(ops.sum_by_line(lines)) == [0]
    assert totals(ops.sum_numbers(lines)) == []
    assert totals(ops.sum_by_frequency(lines)) == []


def test_no_lines(spark):
    lines = spark.createDataFrame([], "path string, offset bigint, value string")
    for fn in (ops.sum_numbers, ops.sum_by_line, ops.sum_by_frequency):
        assert totals(fn(lines)) == []


def test_malformed_lines_are_quarantined_and_left_out(spark):
    # Made-up malformed tokens: decimal, suffix, Unicode minus, full-width digit, exponent, hex,
    # lone sign, thousands separator, NaN and a value past 64 bits.
    bad = ["1.5", "12a", "−3", "３", "1e3", "0x1F", "+", "3,000", "NaN", "9223372036854775808"]
    lines = line_df(spark, ["7"] + [f"1 {b}" for b in bad] + ["-9223372036854775808"])
    assert sorted(r.value for r in ops.malformed_number_lines(lines).collect()) == sorted(f"1 {b}" for b in bad)
    assert totals(ops.sum_numbers(lines)) == [7 - 9223372036854775808]


def test_spellings_of_one_value(spark):
    lines = line_df(spark, ["+5 05 5 -0 0"])
    got = sorted(tuple(r) for r in ops.value_frequencies(lines).collect())
    assert got == [(0, 2), (5, 3)]


def test_overflow_fails(spark):
    lines = line_df(spark, ["9223372036854775807 1"])
    with pytest.raises(Exception):
        ops.sum_numbers(lines).collect()
    with pytest.raises(Exception):
        ops.line_sums(lines).collect()
