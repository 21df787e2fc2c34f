"""JSON properties, group functions in SQL and differences of deliveries against plain Python."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests.lines import line_rows
from textmill.operators.deliveries import block_digests, changed_lines, differing_blocks
from textmill.operators.properties import explode_properties
from textmill.operators.table_functions import register_group_function
from textmill.plans.deliveries import compare_deliveries

# Made-up properties, some of them deliberately malformed.
PROPERTIES = [
    '{"a": 1}', ' {"b":\t2.5e3 }\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},5', "{'a':1}", '{"a":01}', '{"a":NaN}',
    '{"a":1,"a":2}', '{"b":{"a":1,"a":2}}', "", " ", "[1]", '"x"', "null", "7", "{}", '{"":null,"Key":true,"key":false}', '{"l":[1,{"x":2}],"o":{"x":[]}}',
    '{"q":"\\u00e9 \\"quoted\\"\\n","n":-0.125,"big":123456789012345678901234567890}', '{"a":1,}', '{"a"', '﻿{"a":1}', '{"d":"2020-01-01","a.b":"$","a\\"b":1}', None]


def python_properties(text):
    def unique(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def refuse(name):
        raise ValueError(name)

    value = json.loads(text, object_pairs_hook=unique, parse_constant=refuse)
    if not isinstance(value, dict):
        raise ValueError("no object")
    for name, x in value.items():
        if isinstance(x, bool):
            yield name, "boolean", None, json.dumps(x)
        elif isinstance(x, (int, float)):
            yield name, "number", float(x), None
        else:
            yield name, {str: "string", dict: "object", list: "array"}.get(type(x), "null"), None, x if isinstance(x, str) else None


def test_json_properties(spark):
    rows = explode_properties(spark.createDataFrame([*enumerate(PROPERTIES), (0, PROPERTIES[0])], "id int, text string"), "id", "text").collect()
    good, bad = [], []
    for i, text in [*enumerate(PROPERTIES), (0, PROPERTIES[0])]:
        try:
            good += [(i, *x) for x in python_properties(text)] if text is not None else []
        except ValueError:
            bad.append((i, text))
    assert sorted(((r.id, r.name, r.type, r.number_value, r.text_value) for r in rows if r.name is not None), key=repr) == sorted(good, key=repr)
    assert sorted((r.id, r.malformed) for r in rows if r.malformed is not None) == sorted(bad)


class Longest:
    """The longest texts of a group, as many columns as asked for."""

    def __init__(self, n):
        self.n, self.found, self.key = n, [], None

    @staticmethod
    def columns(n):
        return StructType([StructField(x, StringType()) for x in ["k", *(f"longest_{i + 1}" for i in range(n))]])

    def add(self, row):
        self.key, self.found = row["k"], sorted([*self.found, row["v"]], key=len, reverse=True)[: self.n]

    def rows(self):
        yield (self.key, *self.found, *[None] * (self.n - len(self.found)))


def test_group_functions_have_columns_by_their_arguments(spark):
    spark.createDataFrame([("a", "xx"), ("a", "y"), ("a", "zzz"), ("b", "w")], "k string, v string").createOrReplaceTempView("texts")
    register_group_function(spark, "longest", Longest)
    for n in (1, 2):
        found = spark.sql(f"SELECT * FROM longest(TABLE(texts) PARTITION BY k ORDER BY (v), {n})")
        assert found.columns == ["k", *(f"longest_{i + 1}" for i in range(n))]
        assert sorted(tuple(r) for r in found.collect()) == [("a", "zzz", "xx")[: n + 1], ("b", "w", None)[: n + 1]]


def deliveries(spark):
    rng = random.Random(8)
    old = [row for k in range(6) for row in line_rows([f"line {rng.randint(0, 99)}" for _ in range(200)], f"f/{k}.txt")]
    new = [(p, o, v + "!" if rng.random() < 0.01 and p < "f/3" else v) for p, o, v in old if p != "f/5.txt" and (p > "f/1" or rng.random() > 0.02)]
    new += line_rows(["a new file"], "f/new.txt")
    return old, new, lambda rows: spark.createDataFrame(rows, "path string, offset bigint, value string")


def test_differences_of_deliveries(spark, scratch):
    old, new, table = deliveries(spark)
    before, after = ({row[:2]: row[2] for row in rows} for rows in (old, new))
    expected = {
        (*k, "added" if k not in before else "removed" if k not in after else "changed", before.get(k), after.get(k))
        for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    a, b = table(old), table(new + new[:70])
    assert {tuple(r) for r in compare_deliveries(a, b, f"{scratch}/1").collect()} == expected
    swapped = compare_deliveries(b, a, f"{scratch}/2", f"{scratch}/1/new").collect()
    names = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r.path, r.offset, names[r.change], r.new_value, r.old_value) for r in swapped} == expected
    with pytest.raises(FileNotFoundError):
        compare_deliveries(a, b, f"{scratch}/3", f"{scratch}/none")


def test_only_changed_blocks_are_compared(spark):
    old, _, table = deliveries(spark)
    new = [(p, o, "other" if (p, o) == old[500][:2] else v) for p, o, v in old]
    blocks = differing_blocks(*(block_digests(table(x), 100) for x in (old, new)))
    assert [tuple(r) for r in blocks.collect()] == [(old[500][0], old[500][1] // 100)]
    changed = changed_lines(table(old), table(new), blocks, 100)
    assert [tuple(r) for r in changed.collect()] == [(*old[500][:2], "changed", old[500][2], "other")]
    assert re.search("LeftSemi", changed._jdf.queryExecution().optimizedPlan().toString())
