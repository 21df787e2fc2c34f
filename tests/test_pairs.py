from __future__ import annotations

from pyspark.sql import functions as F

from tests.lines import line_df, line_rows, write_table
from textmill.operators import ordering as ops
from textmill.operators.positions import expand_runs
from textmill.plans import custom, pairs as jobs

LINES = ["10 2", "2 9", "2 -1", "", "2", "-3 4", "2 9 77", "10 1"]


def pairs(spark, lines=LINES):
    return ops.int_pairs(line_df(spark, lines))


def ordered(df):
    return [(r.first, r.second) for r in df.orderBy("pos").collect()]


def test_signed_and_unsigned_order(spark):
    assert ordered(ops.secondary_sort(pairs(spark))) == [
        (-3, 4), (2, -1), (2, 0), (2, 9), (2, 9), (10, 1), (10, 2)
    ]
    assert ordered(ops.secondary_sort(pairs(spark), unsigned=True)) == [
        (2, 0), (2, 9), (2, 9), (2, -1), (10, 1), (10, 2), (-3, 4)
    ]


def test_ordered_groups(spark):
    got = sorted((r.first, list(r.seconds)) for r in ops.ordered_groups(pairs(spark)).collect())
    assert got == [(-3, [4]), (2, [-1, 0, 9, 9]), (10, [1, 2])]


def test_report_has_a_separator_before_each_group(spark):
    report = [r.value for r in ops.grouped_report(pairs(spark)).orderBy("line_no").collect()]
    sep = "-" * 48
    assert report == [sep, "-3\t4", sep, "2\t-1", "2\t0", "2\t9", "2\t9", sep, "10\t1", "10\t2"]


def test_malformed_pairs(spark):
    # Made-up bad lines: a decimal, a word, a value past 32 bits and a Unicode minus.
    bad = ["3.5 1", "1 x", "2147483648 1", "−1 2"]
    lines = line_df(spark, ["1\t2", "  4   5  "] + bad)
    assert sorted((r.first, r.second) for r in ops.int_pairs(lines).collect()) == [(1, 2), (4, 5)]
    assert sorted(r.value for r in ops.malformed_pair_lines(lines).collect()) == sorted(bad)


def test_partitioned_sort_keeps_keys_together_and_sorted(spark):
    rows = [f"{i % 7} {(i * 37) % 101 - 50}" for i in range(500)] + ["1 5"] * 300
    out = ops.partitioned_sort(pairs(spark, rows), 4)
    parts = out.withColumn("p", F.spark_partition_id()).collect()
    owner = {}
    for r in parts:
        assert owner.setdefault(r.first, r.p) == r.p
    per_part = {}
    for r in parts:
        per_part.setdefault(r.p, []).append((r.first, r.second))
    for rows_in_part in per_part.values():
        assert rows_in_part == sorted(rows_in_part)
    assert out.rdd.getNumPartitions() == 4 and len(parts) == 800


def test_positions_do_not_depend_on_partition_count(spark):
    rows = [f"{(i * 7919) % 13} {(i * 104729) % 17}" for i in range(2000)]
    df = pairs(spark, rows)
    results = {n: ordered(ops.secondary_sort(df.repartition(n))) for n in (1, 3, 8)}
    assert results[1] == results[3] == results[8] == sorted(results[1])


def test_reduce_groups_profile_matches_brute_force(spark, scratch):
    rows = [f"{i % 5} {(i * 31) % 23 - 11}" for i in range(300)] + ["1 4"] * 50 + ["x"]
    data = write_table(spark, f"{scratch}/data", "pair_lines", line_rows(rows))
    got = {r.first: tuple(r)[1:] for r in custom.reduce_groups_udaf(spark, data).collect()}
    groups = {}
    for line in rows:
        parts = line.split()
        if len(parts) == 2:
            groups.setdefault(int(parts[0]), []).append(int(parts[1]))
    for first, seconds in groups.items():
        s = sorted(seconds)
        assert got[first] == (len(s), s[0], s[-1], s[(len(s) - 1) // 2])


def test_report_job_writes_text(spark, scratch):
    data = write_table(spark, f"{scratch}/data", "pair_lines", line_rows(LINES + ["7 x"]))
    out = f"{scratch}/out"
    jobs.pair_secondary_sort_report(spark, data, out)
    assert [r.value for r in spark.read.text(f"{out}/text").collect()][:2] == ["-" * 48, "-3\t4"]
    assert [r.value for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["7 x"]


def test_a_common_pair_is_spread_over_many_tasks(spark):
    rows = spark.range(60_000).selectExpr("cast(if(id % 2 = 0, 7, id % 500) as int) as first", "cast(if(id % 2 = 0, -7, id % 11) as int) as second")
    sorted_rows = expand_runs(ops.counted_pairs(rows), ["first", "second"], piece=1000)
    got = sorted_rows.withColumn("task", F.spark_partition_id()).toPandas().sort_values("pos")
    assert got.pos.tolist() == [*range(1, 60_001)]
    pairs = [*zip(got["first"], got["second"])]
    assert pairs == sorted(pairs) == sorted((r.first, r.second) for r in rows.collect())
    common = got[(got["first"] == 7) & (got["second"] == -7)]
    assert len(common) == 30_000 and common.groupby("task").size().max() < 10_000
    assert expand_runs(ops.counted_pairs(rows.limit(0)), ["first", "second"]).count() == 0
