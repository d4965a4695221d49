"""Column expressions over registry text: months, condition tokens, names, positions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialscope.schema import MONTHS

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A character that is not white space in Python's sense (str.isspace): Unicode
# White_Space plus the four information separators U+001C..U+001F.
_NON_BLANK = r"(?U)[^\s\x1c-\x1f]"

# Unicode White_Space (with the (?U) flag), used by the sponsor normal form.
_WS = r"\s"


def month_number(label: ColumnLike) -> Column:
    """1..12 for an exact three-letter month abbreviation, otherwise NULL (int)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _col(label))
    return F.when(pos > 0, pos.cast("int"))


def month_name(number: ColumnLike) -> Column:
    """Inverse of :func:`month_number`: 1..12 to ``Jan``..``Dec``; NULL elsewhere."""
    n = _col(number)
    return F.when((n >= 1) & (n <= 12), F.get(F.array(*[F.lit(m) for m in MONTHS]), n - 1))


def month_prefix(completion: ColumnLike) -> Column:
    """The first three characters of a completion label."""
    return F.substring(_col(completion), 1, 3)


def split_keep_empty(text: ColumnLike, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty and trailing pieces."""
    return F.split(_col(text), re.escape(sep), -1)


def condition_tokens(conditions: ColumnLike) -> Column:
    """Array of comma-separated condition tokens, untrimmed, empty tokens kept.

    A NULL list gives NULL, which ``explode`` turns into no rows.
    """
    return split_keep_empty(conditions, ",")


def is_nonblank(text: ColumnLike) -> Column:
    """True when the text has a character that is not white space."""
    return _col(text).rlike(_NON_BLANK)


def strip_white(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), rf"(?U)^{_WS}+|{_WS}+\z", "")


def name_normal_form(name: ColumnLike) -> Column:
    """Normal form of an organisation name.

    Trim white space, then surrounding double quotes, then white space again;
    collapse inner white-space runs to one space; lower-case. Spellings that
    differ only in case, quoting or spacing share a normal form.
    """
    trimmed = strip_white(name)
    unquoted = F.regexp_replace(trimmed, r'^"+|"+\z', "")
    retrimmed = strip_white(unquoted)
    collapsed = F.regexp_replace(retrimmed, rf"(?U){_WS}+", " ")
    return F.lower(collapsed)


def field_at(line: ColumnLike, sep: str, position: int, empty_as_null: bool = False) -> Column:
    """The 1-based ``position``-th piece of a line split on every ``sep``.

    Quotes are not honoured. A line with fewer pieces gives NULL; with
    ``empty_as_null`` an empty piece is NULL too.
    """
    pieces = split_keep_empty(line, sep)
    value = F.when(F.size(pieces) >= position, F.element_at(pieces, position))
    if empty_as_null:
        value = F.nullif(value, F.lit(""))
    return value


def strip_trailing_cr(line: ColumnLike) -> Column:
    """Remove one trailing carriage return."""
    col = _col(line)
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def strip_bom(line: ColumnLike) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_col(line), "^\ufeff", "")
