"""Strict number checks and exact decimal rounding.

Number text is accepted only in plain ASCII form: an optional sign and
digits for integers; an optional sign, digits with an optional decimal
point, and an optional exponent for decimals.  ``nan``, ``inf``, ``1_000``,
hexadecimal and Java suffixes such as ``1d`` are rejected, and so is any
value that overflows.

Money and scores are summed as decimals and rounded half away from zero,
so results do not depend on row order, partitioning or binary floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

MAX_DOUBLE = 1.7976931348623157e308

# Sums keep three parts, so that no finite value is lost or rounded early: values
# below 1e9 with 18 decimal places, those below 1e18 with 8 (all that a double of
# this size has), and larger ones as doubles, which no longer resolve cents.
FINE, FINE_LIMIT = "decimal(38,18)", 1e9
COARSE, COARSE_LIMIT = "decimal(38,8)", 1e18
PARTS = ("fine", "coarse", "large")
ROOM = {"fine": "decimal(37,18)", "coarse": "decimal(37,8)", "large": "double"}


def parse_long(text: Column) -> Column:
    """Integer text as bigint; NULL when malformed or beyond 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Finite decimal or exponent text as double; NULL otherwise."""
    return finite(double_or_null(text))


def double_or_null(text: Column) -> Column:
    """Decimal or exponent text as double (possibly infinite); NULL when malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """``value`` when it is a finite double, else NULL.

    ``value`` appears twice, so pass a column reference rather than an
    expensive expression where the plan cannot share the work.
    """
    return F.when(F.abs(value) <= MAX_DOUBLE, value)


def exact_parts(value: Column) -> dict[str, Column]:
    """A double as its exact part of a sum; the other parts are NULL."""
    size = F.abs(value)
    return {
        "fine": F.when(size < FINE_LIMIT, value).cast(FINE),
        "coarse": F.when((size >= FINE_LIMIT) & (size < COARSE_LIMIT), value).cast(COARSE),
        "large": F.when(size >= COARSE_LIMIT, value),
    }


def exact_sum(value: Column) -> Column:
    """Sum of a double column in exact parts (an aggregate); see :func:`rounded_total`."""
    return F.struct(*(F.sum(part).alias(name) for name, part in exact_parts(value).items()))


def merged_sum(name: str) -> Column:
    """Sum of the column ``name`` of exact sums (an aggregate)."""
    return F.struct(*(F.sum(f"{name}.{part}").alias(part) for part in PARTS))


def added(a: Column, b: Column) -> Column:
    """The sum of two exact sums."""
    def plus(part: str) -> Column:
        # One digit fewer in front leaves room for the carry, so no decimal place is lost.
        x, y = (s[part].cast(ROOM[part]) for s in (a, b))
        return F.coalesce(x + y, x, y).alias(part)

    return F.struct(*map(plus, PARTS))


def rounded_total(total: Column, places: int = 2) -> Column:
    """An exact sum rounded half away from zero, as a double."""
    coarse = F.coalesce(total["coarse"], F.lit(0)) + F.coalesce(total["fine"].cast(COARSE), F.lit(0))
    rounded = F.round(coarse, places).cast("double") + F.coalesce(total["large"], F.lit(0.0))
    return F.when(_only_fine(total), F.round(total["fine"], places).cast("double")).otherwise(rounded)


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` for an exact sum, rounded half away from zero, as a double.

    The quotient has 18 decimal places, so it is rounded correctly to 2 or 3
    places for any group of fewer than 10^15 rows.
    """
    mean = F.round(rounded_total(total, 8) / count, places)
    return F.when(_only_fine(total), F.round(total["fine"] / count, places).cast("double")).otherwise(mean)


def rounded_mean(value: Column, places: int = 2) -> Column:
    """Mean of a double column from its exact sum, rounded half away from zero (an aggregate)."""
    return rounded_ratio(exact_sum(value), F.count(value), places)


def _only_fine(total: Column) -> Column:
    return total["coarse"].isNull() & total["large"].isNull()
