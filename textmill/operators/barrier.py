"""Evaluate parsed columns once.

Catalyst pushes a filter below the projection that computes its columns, substituting the
column definitions into the condition; the filter and the projection then both evaluate
expensive parsing expressions. Passing the rows through a one-element generator keeps
later filters above it, so each parsed field is computed once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed before any filter that follows."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
