"""Column expressions shared by the jobs: text cleaning, lenient parsing, rounding and safe arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including tabs and the ideographic space U+3000.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_DAY = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Strip leading and trailing Unicode white space; empty text becomes null."""
    stripped = F.regexp_replace(col_of(c).cast("string"), _EDGE_SPACE, "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def plain_decimal(c) -> Column:
    """Parse stripped text as a plain decimal number (optional sign, digits, optional fraction); else null."""
    s = strip_text(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.cast("double"))


def nan_to_null(c) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def lookup(c, mapping: dict, value_type: str = "int") -> Column:
    """Exact lookup of text in a small literal vocabulary; a miss or null gives null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col_of(c)).cast(value_type)


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even at `digits` decimals, as NumPy does; negative zero becomes zero."""
    scale = 10.0 ** digits
    x = col_of(c)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_div(num, den) -> Column:
    """num / den, with 0 when den is 0."""
    d = col_of(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(col_of(num) / d)


def ceil_div(num, den) -> Column:
    return F.ceil(col_of(num) / col_of(den)).cast("long")


def parse_day(c) -> Column:
    """Read text as a real calendar date written yyyy-MM-dd or yyyy/MM/dd after stripping; else null."""
    s = strip_text(c)
    return (F.when(s.rlike(_ISO_DAY), F.try_to_date(s, "yyyy-MM-dd"))
            .when(s.rlike(_SLASH_DAY), F.try_to_date(s, "yyyy/MM/dd")))


def month_key(day) -> Column:
    return F.date_format(col_of(day), "yyyy-MM")


def near_zero_span(lo, hi) -> Column:
    """True when hi - lo is within the tolerance 1e-8 + 1e-5 * |lo| used for min-max scaling."""
    return (col_of(hi) - col_of(lo)) <= (F.lit(1e-8) + F.lit(1e-5) * F.abs(col_of(lo)))


def min_max_scaled(x, lo, hi) -> Column:
    """(x - lo) / (hi - lo), or 0 when the span is about zero."""
    return F.when(near_zero_span(lo, hi), F.lit(0.0)).otherwise((col_of(x) - col_of(lo)) / (col_of(hi) - col_of(lo)))


def ratio_or_zero(num, den, eps: float = 1e-12) -> Column:
    """num / den, 0 when |den| is at most eps."""
    d = col_of(den)
    return F.when(F.abs(d) <= eps, F.lit(0.0)).otherwise(col_of(num) / d)


def exact_mean_rounded(c, digits: int) -> Column:
    """Mean of a column rounded half-even at `digits` decimals, computed on exact decimal sums.

    A float mean can sit one ulp either side of a tie such as 6.975, so the rounded value would
    depend on summation order; the decimal sum makes the result independent of partitioning."""
    x = col_of(c)
    total = F.sum(x.cast("decimal(20,6)"))
    n = F.count(x)
    return F.when(n == 0, F.lit(None).cast("double")).otherwise(
        F.bround(total / n.cast("decimal(10,0)"), digits).cast("double"))
