"""Text expressions: staging, usability tests and ranked-slot choice.

All helpers return built-in Spark ``Column`` expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.schemas import MISSING_VALUE

# Characters of code point 0 to 32: the control characters and the space. CSV writers strip
# exactly these from both ends of a value, so staged text is trimmed of them.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(33))


def as_column(c: str | Column) -> Column:
    """A column given by name or as an expression."""
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Remove characters of code point 0-32 from both ends of a string."""
    return F.trim(as_column(c), F.lit(CONTROL_AND_SPACE))


def stage(c: str | Column) -> Column:
    """Stage a value as a CSV round trip would: text, trimmed of code points 0-32, '' as NULL."""
    return F.nullif(trim_control(as_column(c).cast("string")), F.lit(""))


def is_usable(c: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string (a lone space is usable)."""
    c = as_column(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for a non-empty value made only of characters of code point 0-32."""
    c = as_column(c)
    return (F.length(c) > 0) & (trim_control(c) == F.lit(""))


def is_substantive(c: str | Column) -> Column:
    """True when the value is neither NULL, '' nor made only of code points 0-32."""
    c = as_column(c)
    return c.isNotNull() & (trim_control(c) != F.lit(""))


def first_usable(slots: list[str | Column], default: str | None = MISSING_VALUE) -> Column:
    """First slot whose value is neither NULL nor '', else ``default``.

    This is the ranked-attribute rule: Python-style truthiness over text, so '' is skipped
    while ' ' and '0' are kept. Slots are cast to text first so that a numeric slot
    cannot make the whole expression fail under ANSI mode.
    """
    parts = [F.nullif(as_column(s).cast("string"), F.lit("")) for s in slots]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def chosen_slot(slots: list[str | Column]) -> Column:
    """Number (1-based) of the first usable slot, 0 when none is usable."""
    expr = F.lit(0)
    for position in range(len(slots), 0, -1):
        expr = F.when(is_usable(slots[position - 1]), F.lit(position)).otherwise(expr)
    return expr


def concat_address(line1: str | Column, line2: str | Column) -> Column:
    """Join two address lines with a bare comma, skipping NULL lines."""
    return F.concat_ws(",", as_column(line1), as_column(line2))
