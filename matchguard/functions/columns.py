"""Column-expression helpers shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs and other Unicode spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Text that begins and ends with a visible ASCII character, as most does.
_NO_OUTER_SPACE = r"(?s)^[!-~](.*[!-~])?\z"


def strip(col: Column | str) -> Column:
    """Remove outer white space (``trim`` alone leaves tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_NO_OUTER_SPACE), c).otherwise(F.regexp_replace(c, _OUTER_SPACE, ""))


def has_text(col: Column | str) -> Column:
    """True when something is left of the text after :func:`strip`; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"(?U)\S")


def blank_to_null(col: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip(col)
    return F.when(s != "", s)


def goals_int(col: Column | str) -> Column:
    """Goal text read as a decimal number and truncated to an integer.

    ``'2.0'`` is 2 and ``' 1'`` is 1; empty, ``'x'``, ``'-'``, ``'n/a'`` and
    other text that is not a number give NULL.
    """
    return strip(col).try_cast("double").try_cast("int")


def number_or_null(col: Column | str) -> Column:
    """Text read as a double, NULL when empty or not numeric."""
    s = strip(col)
    d = s.try_cast("double")
    return F.when(F.isnan(d), None).otherwise(d)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(num, den)


def flag(pred: Column) -> Column:
    """0/1 integer flag; a NULL predicate gives 0."""
    return F.coalesce(pred, F.lit(False)).cast("int")


def null_mean(cols: list[Column]) -> Column:
    """Mean of the non-null values among ``cols``; NULL if all are NULL."""
    if not cols:
        return F.lit(None).cast("double")
    total = F.coalesce(cols[0], F.lit(0.0))
    count = cols[0].isNotNull().cast("int")
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
        count = count + c.isNotNull().cast("int")
    return F.try_divide(total, count.cast("double"))


def null_sum(cols: list[Column]) -> Column:
    """Sum that is NULL when any part is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total



def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round half to even on the scaled binary value (as NumPy's ``round``).

    ``bround`` rounds the decimal text of a double instead, which differs
    on values such as 6.7250000000000005.
    """
    scale = float(10 ** digits)
    return F.rint(col * scale) / scale
