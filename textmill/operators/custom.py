"""User functions: zero-or-more rows per input row, and a function over each key group.

These are the slow path (Python runs in the workers over Arrow batches); the other
operators stay in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _field_names(schema: str | StructType, df: DataFrame) -> list[str]:
    if isinstance(schema, StructType):
        return schema.fieldNames()
    return df.sparkSession.createDataFrame([], schema).columns


def flat_map(
    df: DataFrame,
    fn: Callable[[dict[str, Any], Any], Iterable[Sequence[Any]]],
    schema: str | StructType,
    setup: Callable[[], Any] | None = None,
    cleanup: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``fn(row, context)`` to every row; it yields zero or more output tuples.

    ``setup()`` runs once per task before the first row and its result is passed to ``fn``
    as ``context``; ``cleanup(context)`` runs once per task after the last row, also when
    ``fn`` fails. Rows travel as Arrow batches (``mapInPandas``).
    """
    names = _field_names(schema, df)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        try:
            for batch in batches:
                out: list[Sequence[Any]] = []
                for row in batch.to_dict("records"):
                    out.extend(fn(row, context))
                yield pd.DataFrame(out, columns=names)
        finally:
            if cleanup:
                cleanup(context)

    return df.mapInPandas(run, schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str | StructType,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``fn(key, rows)`` to all rows of each key group, rows sorted by ``order_by``.

    Spark shuffles on the keys and hands each group to ``fn`` as one pandas DataFrame, so a
    group must fit in a worker's memory: pre-aggregate (for example, count equal rows)
    before calling this when a key can be very common.
    """
    order = list(order_by or [])

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if order:
            pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        return fn(key, pdf)

    return df.groupBy(*keys).applyInPandas(run, schema)
