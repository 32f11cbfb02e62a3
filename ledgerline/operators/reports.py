"""Ordered first-N reports.

A global ``orderBy(...).limit(n)`` is planned by Spark as a per-task top-n
followed by a merge of ``n`` rows per task, so no task sorts the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def first_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (give a total order)."""
    return df.orderBy(*order).limit(n)
