"""Small helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, keep: list[str], derived: list[Column]) -> DataFrame:
    """Evaluate ``derived`` columns once per row, behind a generator barrier.

    Filters on the derived columns stay above the barrier instead of being
    rewritten into copies of the (regular-expression heavy) expressions.
    """
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(F.struct(*derived))))
