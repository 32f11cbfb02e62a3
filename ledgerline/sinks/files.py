"""File sinks.

Spark writes one shard per task into the target folder, so output scales
with the cluster.  JSON objects keep the column order of the DataFrame and
non-ASCII text unescaped; CSV output has a header line and quotes fields
holding commas or quotes (quotes inside are doubled).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_root


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV shards, each with a header line."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )


def two_decimals(df: DataFrame, *columns: str) -> DataFrame:
    """Render numeric ``columns`` as text with exactly two decimals, no grouping."""
    return df.select(
        *[
            F.format_string("%.2f", F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def write_ndjson(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON Lines shards, one object per row in column order."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_fanout(df: DataFrame, paths: Sequence[str], mode: str = "overwrite") -> DataFrame:
    """Compute ``df`` once and write it as JSON Lines to every path in ``paths``.

    The result is checkpointed to the shared checkpoint folder first, so the
    computation runs once, survives the loss of executors, and every
    destination receives exactly the same rows.  The checkpointed DataFrame
    is returned for further use.
    """
    scratch_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    for p in paths:
        write_ndjson(stable, p, mode)
    return stable
