"""Jobs over events with JSON properties (table ``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.properties import explode_properties
from textmill.session import new_run_dir
from textmill.sources.lines import read_table
from textmill.sources.sinks import commit_table


def event_properties(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per event and property, with its type and value; malformed texts are quarantined.

    Events are parsed once; ``<out_dir>/quarantine`` has (event_id, props) of the malformed ones.
    """
    out = out_dir or new_run_dir(spark, "event_properties")
    parsed = spark.read.parquet(commit_table(explode_properties(read_table(spark, data_dir, "events"), "event_id", "props"), f"{out}/parsed"))
    commit_table(parsed.where("malformed is not null").selectExpr("event_id", "malformed as props"), f"{out}/quarantine")
    return parsed.where("name is not null").drop("malformed")


# What the job returns, over a view of the table; the tests run it in DuckDB.
EVENT_PROPERTIES_SQL = """
WITH e AS (SELECT event_id, props, unnest(json_keys(props)) AS name FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT'),
     v AS (SELECT event_id, name, json_extract(props, '$."' || name || '"') AS value FROM e)
SELECT event_id, name,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value AS DOUBLE) END AS number_value,
       CASE WHEN json_type(value) IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value
FROM v
"""
