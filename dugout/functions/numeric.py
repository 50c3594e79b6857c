"""Lenient parsing and NULL-safe arithmetic as Column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that boxscore feeds print for undefined rates.
RATE_PLACEHOLDERS = (".---", "-.--")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, type_name: str) -> Column:
    """Cast that yields NULL instead of failing on unparseable input."""
    return col(c).try_cast(type_name)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def blank_to_null(c) -> Column:
    """Empty or all-blank text becomes NULL."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def strip_placeholders(c) -> Column:
    """Trimmed text with rate placeholders and blanks turned into NULL."""
    t = F.trim(col(c))
    return F.when((t != "") & ~t.isin(*RATE_PLACEHOLDERS), t)


def lenient_double(c) -> Column:
    """Text to double; unparseable text, placeholders and NaN become NULL."""
    return nan_to_null(try_cast(strip_placeholders(c), "double"))


def lenient_int(c, type_name: str = "int") -> Column:
    """Text to an integer type.

    Integral numbers written with a decimal part (``'3.0'``, ``'2024.0'``) are
    accepted; fractional or unparseable text becomes NULL.
    """
    d = lenient_double(c)
    return F.when(d == F.floor(d), try_cast(d, type_name))


def decimal_text(c) -> Column:
    """Decimal text such as innings ``'5.2'`` read as the number 5.2."""
    return lenient_double(c)


def ratio(num, den) -> Column:
    """num / den as double; NULL on a zero or NULL denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def bool_flag(c) -> Column:
    """``'1'`` / ``'0'`` (or numeric 1 / 0) to boolean; anything else NULL."""
    t = F.trim(col(c).cast("string"))
    return F.when(t.isin("1", "1.0"), F.lit(True)).when(t.isin("0", "0.0"), F.lit(False))


def between_or_null(c, lo, hi) -> Column:
    """Value kept when within the inclusive bounds, else NULL (row stays)."""
    c = col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
