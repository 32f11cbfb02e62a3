"""Text helpers: whitespace trimming and splitting one CSV record per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts; str.strip() removes
# these, and the same set is trimmed here from lines and fields.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# One CSV field, preceded by its comma: a quoted field (doubled quotes inside,
# possibly unclosed, text after the closing quote kept literally) or an
# unquoted run of non-commas.
_FIELD_PATTERN = r',("(?:[^"]|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_BODY = r'^"((?:[^"]|"")*+)'
_QUOTED_TAIL = r'^"(?:[^"]|"")*+"?(.*)$'


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.btrim(col, F.lit(WHITESPACE))


def csv_fields(stripped_line: Column) -> Column:
    """Split a line into its raw CSV fields (still quoted, untrimmed).

    The result is ``array<string>``; its size is the field count, so
    ``a,b,`` has three fields and an empty line has none.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), stripped_line), F.lit(_FIELD_PATTERN), 1
    )


def decode_field(raw: Column) -> Column:
    """Unquote one raw field and trim it.

    A field that starts with a double quote loses its quotes and has doubled
    quotes collapsed; any text after the closing quote is appended as is.
    Other fields are taken literally.
    """
    unquoted = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED_BODY, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _QUOTED_TAIL, 1),
    )
    return strip_ws(F.when(raw.startswith('"'), unquoted).otherwise(raw))


def field_at(fields: Column, index: int | Column) -> Column:
    """Trimmed text of the 0-based field ``index``; NULL when absent."""
    pos = (index + 1) if isinstance(index, Column) else F.lit(index + 1)
    return decode_field(F.try_element_at(fields, pos))


def starts_with_any(col: Column, prefixes: tuple[str, ...]) -> Column:
    """True when ``col`` starts with one of ``prefixes`` (case-sensitive)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond
