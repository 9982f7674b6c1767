"""Column expressions that parse the raw text cells of the panel tables.

All of them are native Spark expressions (no Python), safe under ANSI mode:
anything that does not look like a number becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII blanks and controls, no-break and other
# Unicode space separators, and the information separators Python also strips.
WHITESPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]"
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number with an optional leading minus, such as "43.1" or "-2".
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# The first bracketed interval "[a-b]" of two plain unsigned decimals.
INTERVAL = r"\[([0-9]+(?:\.[0-9]+)?)-([0-9]+(?:\.[0-9]+)?)\]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces...)."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def parse_year(col: Column) -> Column:
    """Year of a cell such as ``" 2015"`` or ``" 2015-2016"`` (its first year); NULL otherwise."""
    head = strip_ws(F.substring_index(col, "-", 1))
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def parse_value(col: Column) -> Column:
    """The estimate before the first ``[`` when it is a plain decimal number, else NULL."""
    head = strip_ws(F.substring_index(col, "[", 1))
    return F.when(head.rlike(PLAIN_NUMBER), head.try_cast("double"))


def parse_lower(col: Column) -> Column:
    """Lower bound of the first ``[a-b]`` interval of a cell, else NULL."""
    return F.when(col.rlike(INTERVAL), F.regexp_extract(col, INTERVAL, 1).try_cast("double"))


def parse_upper(col: Column) -> Column:
    """Upper bound of the first ``[a-b]`` interval of a cell, else NULL."""
    return F.when(col.rlike(INTERVAL), F.regexp_extract(col, INTERVAL, 2).try_cast("double"))


def has_interval(col: Column) -> Column:
    """True when the cell holds a ``[`` followed later by ``]``; false for NULL cells."""
    return F.coalesce(col.rlike(r"\[.*\]"), F.lit(False))


def certainty_weight(value: Column, lower: Column, upper: Column) -> Column:
    """``1 - clip((upper - lower) / value, 0, 0.5) / 0.5``.

    NULL without both bounds and a value.  A zero value gives 0 when the
    interval has positive width and NULL otherwise.
    """
    ratio = (upper - lower) / value
    clipped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(0.5))
    return (
        F.when(value.isNull() | lower.isNull() | upper.isNull(), F.lit(None).cast("double"))
        .when(value == 0, F.when(upper > lower, F.lit(0.0)))
        .otherwise(F.lit(1.0) - clipped / F.lit(0.5))
    )
