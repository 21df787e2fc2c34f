"""Functions over ordered groups of rows that are called from SQL."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any, Protocol

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult


class GroupFold(Protocol):
    """What a group function is made of. It is created for each group with the call's arguments."""

    @staticmethod
    def columns(*args: Any) -> StructType:
        """The output columns for these arguments."""

    def add(self, row: Row) -> None:
        """Take the next row of the group."""

    def rows(self) -> Iterable[tuple]:
        """Output rows of the group, after its last row."""


def register_group_function(spark: SparkSession, name: str, fold: type[GroupFold]) -> None:
    """Make ``fold`` callable in SQL of this session:

    ``SELECT * FROM name(TABLE(t) PARTITION BY key ORDER BY (value), argument, ...)``

    Arguments must be constants, since the output columns follow from them. Rows are handed over one
    by one, so a group of any size needs only the memory that ``fold`` takes.
    """

    class GroupFunction:
        def __init__(self) -> None:
            self.fold = None

        @staticmethod
        def analyze(table: AnalyzeArgument, *args: AnalyzeArgument) -> AnalyzeResult:
            if not table.isTable or not all(x.isConstantExpression for x in args):
                raise ValueError(f"{name} takes a table and constants")
            return AnalyzeResult(schema=fold.columns(*(x.value for x in args)))

        def eval(self, row: Row, *args: Any) -> None:
            if self.fold is None:
                self.fold = fold(*args)
            self.fold.add(row)

        def terminate(self) -> Iterable[tuple]:
            if self.fold is not None:
                yield from self.fold.rows()

    spark.udtf.register(name, udtf(GroupFunction))
