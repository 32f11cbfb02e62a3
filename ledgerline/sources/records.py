"""Lines to CSV records.

Each line is trimmed; blank lines and lines starting with a header prefix
(case-sensitive, anywhere in the input) are skipped; the rest is split as
one CSV record.  The split happens once per line behind an ``explode``
barrier, so predicates on the fields are not rewritten into extra copies of
the regular-expression split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import csv_fields, field_at, starts_with_any, strip_ws

FIELDS = "fields"
N_FIELDS = "n_fields"


def split_records(
    lines: DataFrame, header_prefixes: tuple[str, ...], line_col: str = "line"
) -> DataFrame:
    """Keep data lines and add ``fields`` (raw CSV fields) and ``n_fields``.

    All input columns are kept, including the untrimmed ``line``.
    """
    stripped = lines.select("*", strip_ws(F.coalesce(F.col(line_col), F.lit(""))).alias("_stripped"))
    s = F.col("_stripped")
    keep = (s != "") & ~starts_with_any(s, header_prefixes)
    records = stripped.select(
        *[F.col(c) for c in lines.columns],
        F.explode(F.when(keep, F.array(csv_fields(s))).otherwise(F.array())).alias(FIELDS),
    )
    return records.withColumn(N_FIELDS, F.size(FIELDS))


def field(index: int | Column) -> Column:
    """Trimmed text of field ``index`` of the current record."""
    return field_at(F.col(FIELDS), index)


def n_fields() -> Column:
    return F.col(N_FIELDS)
