"""JSON properties as typed values, one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_properties(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, malformed, name, type, number_value, text_value) of JSON objects, one row per top-level key.

    ``malformed`` is the text where it is not exactly one JSON object or an object repeats a key;
    all else is null there, and null in a row of well-formed text. An empty object gives a row without
    a ``name``, a null text none. ``type`` is 'string', 'number', 'boolean', 'null', 'object' or
    'array'; strings and booleans have a ``text_value``, numbers a ``number_value``.

    The parser stops at the end of the first value. So the text is parsed as the first element of
    an array and followed by a number made from it: that is in its place only if nothing else is.
    """
    text = F.col(text_column)
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    given = rows.where(text.isNotNull()).select(F.col(id_column), text.alias("_text"), mark.alias("_mark"), pair.alias("_pair"))
    alone = F.try_variant_get("_pair", "$[1]", "bigint").eqNullSafe(F.col("_mark"))
    first = F.try_variant_get("_pair", "$[0]", "variant")
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
    parsed = given.select(id_column, F.when(alone & is_object, first).alias("_object"), "_text").withColumn(
        "malformed", F.when(F.col("_object").isNull(), F.col("_text"))).drop("_text")
    # Keys and values of the object, or one row of nulls.
    keys = parsed.lateralJoin(rows.sparkSession.tvf.variant_explode_outer(F.col("_object").outer()))
    kind, value = F.schema_of_variant("value"), F.col("value")
    named = (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind.isNotNull(), "number"))
    return keys.select(id_column, "malformed", F.col("key").alias("name"), named.alias("type"), value).select(
        id_column, "malformed", "name", "type",
        F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double")).alias("number_value"),
        F.when(F.col("type").isin("string", "boolean"), F.try_variant_get("value", "$", "string")).alias("text_value"))
