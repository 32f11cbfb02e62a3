"""Row filter that fails the job on a bad row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_unless(df: DataFrame, applies: Column, ok: Column, message: Column) -> DataFrame:
    """Keep rows where ``applies``; fail the job if such a row is not ``ok``.

    Rows where ``applies`` is false are dropped silently.  The check is a
    filter, so the optimizer cannot prune it even when no output column
    depends on the checked fields.
    """
    check = F.when(~F.coalesce(applies, F.lit(False)), F.lit(False)).when(
        F.coalesce(ok, F.lit(False)), F.lit(True)
    ).otherwise(F.raise_error(message))
    return df.filter(check)
