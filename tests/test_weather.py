from __future__ import annotations

from tests.lines import line_df
from textmill.operators import weather as ops


def reading(year: str, signed: str, quality: str) -> str:
    """A made-up observation line: 15 zeros, the year, 68 zeros, the reading, the code."""
    return "0" * 15 + year + "0" * 68 + signed + quality


ROWS = [
    reading("1901", "+0050", "1"),
    reading("1901", "+0050", "5"),
    reading("1901", "-0011", "1"),
    reading("1901", "+0300", "2"),
    reading("1901", "+9999", "9"),
    reading("1902", "-0003", "1"),
    reading("1902", "-0004", "0"),
    reading("1903", "+9999", "1"),
]


def table(rows):
    return sorted(tuple(r) for r in rows)


def test_fixture_statistics(spark):
    recs = ops.weather_records(line_df(spark, ROWS))
    present = ops.present_readings(recs)
    assert table(ops.max_temperature(present).collect()) == [("1901", 300), ("1902", -3)]
    assert table(ops.truncated_mean(present).collect()) == [("1901", 97), ("1902", -3)]
    assert table(ops.truncated_mean(ops.quality_readings(recs)).collect()) == [("1901", 29), ("1902", -3)]
    assert [tuple(r) for r in ops.top_n(present, 5).collect()] == [(1, 300), (2, 50), (3, 50), (4, -3), (5, -4)]
    padded = [r.temperature for r in ops.top_n(present, 5, pad_zeros=True).collect()]
    assert padded == [300, 50, 50, 0, 0]


def test_short_lines_exact_length_and_negative_sentinel(spark):
    line92 = reading("1950", "+0100", "")
    rows = [
        reading("1950", "+0100", "1")[:91],  # 91 characters: skipped
        line92,  # 92 characters: no quality code
        reading("1950", "-9999", "1"),  # kept only by the quality rule
        reading("1950", " 0020", "1"),  # blank sign reads as positive
        reading("1950", "+00x0", "1"),  # not four digits: skipped
    ]
    lines = line_df(spark, rows)
    recs = ops.weather_records(lines)
    got = table(recs.select("temperature", "quality").collect())
    assert got == table([(100, None), (-9999, "1"), (20, "1")])
    assert len(ops.skipped_weather_lines(lines).collect()) == 2
    assert table(ops.max_temperature(ops.present_readings(recs)).collect()) == [("1950", 100)]
    assert table(ops.truncated_mean(ops.quality_readings(recs)).collect()) == [("1950", (-9999 + 20) // 2 + 1)]


def test_top_per_year_and_median(spark):
    recs = ops.present_readings(ops.weather_records(line_df(spark, ROWS)))
    got = table(ops.top_n_per_year(recs, 2).collect())
    assert got == [("1901", 1, 300), ("1901", 2, 50), ("1902", 1, -3), ("1902", 2, -4)]
    med = dict(tuple(r) for r in ops.median_approx(recs).collect())
    assert med["1901"] == 50 and med["1902"] in (-4, -3)


def test_median_rank_error_within_one_percent(spark, data_root):
    from textmill.plans import weather as jobs

    data = f"{data_root}/sf0.01"
    readings = {}
    for r in jobs._present_once(spark, data).select("year", "temperature").collect():
        readings.setdefault(r.year, []).append(r.temperature)
    medians = {r.year: r.median_temperature for r in jobs.yearly_median_temperature_approx(spark, data).collect()}
    assert set(medians) == set(readings)
    for year, values in readings.items():
        n, v = len(values), medians[year]
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= n / 2 + 0.01 * n and at_most >= n / 2 - 0.01 * n


def test_monthly_anomalies_and_yearly_statistics(spark):
    # Made-up readings of one station in January.
    month = lambda year, signed, quality="1": "0" * 15 + year + "01" + "0" * 66 + signed + quality
    lines = line_df(spark, [month("1901", "-0003"), month("1901", "-0004"), month("1902", "+0010"), month("1902", "-9999", "1"), month("1903", "+9999")])
    assert table(ops.monthly_anomalies(ops.monthly_readings(lines)).collect()) == [
        ("0" * 11, "1901", "01", -3, 1, -4), ("0" * 11, "1902", "01", 10, 1, 9)]
    assert table(ops.yearly_statistics(ops.weather_records(lines)).where("year < '1903'").collect()) == [
        ("1901", -3, -3, -3), ("1902", 10, 10, -4994)]
    assert [tuple(r) for r in ops.yearly_statistics(ops.weather_records(lines)).where("year = '1903'").collect()] == [("1903", None, None, None)]


def test_yearly_report_is_built_from_its_text(spark, scratch):
    from tests.lines import line_rows, write_table
    from textmill.plans.weather import yearly_temperature_report

    only_passing = reading("1904", "-9999", "1")  # absent, but its quality passes
    write_table(spark, scratch, "weather_lines", line_rows([*ROWS, only_passing]) + line_rows(ROWS[:1]))
    report = yearly_temperature_report(spark, scratch, f"{scratch}/out")
    assert table(report.collect()) == [("1901", 300, 97, 29), ("1902", -3, -3, -3), ("1904", None, None, -9999)]
    assert [r.value for r in spark.read.text(f"{scratch}/out/max_temperature").collect()] == ["1901\t300", "1902\t-3"]
