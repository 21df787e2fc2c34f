"""What a reader does with malformed lines: drop (and quarantine) or fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("drop", "fail")


def keep_well_formed(parsed: DataFrame, ok_col: str, what: str, on_error: str = "drop") -> DataFrame:
    """Rows whose ``ok_col`` is true. With ``on_error='fail'`` the first malformed line
    stops the job with an error naming its path and offset instead."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    ok = F.col(ok_col)
    if on_error == "drop":
        return parsed.where(ok)
    message = F.concat(F.lit(f"malformed {what} line at "), F.col("path"), F.lit(":"), F.col("offset").cast("string"))
    # The error sits in the filter condition itself, so it is evaluated for every row.
    return parsed.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
