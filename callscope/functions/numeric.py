"""Numeric column expressions.

Rounding follows the rule used by the curated tables: scale, round half to
even on the binary value, scale back (``rint(x * 10^d) / 10^d``). Spark's
``round`` rounds half up and ``bround`` rounds the decimal value, and both
disagree with it on values such as 0.125 or 0.545.

Sums of money and latency are taken exactly. A distributed floating-point sum
can differ in its last bit between runs and partitionings, which would flip a
rounding tie. So values are summed as whole units (a millionth of a dollar, a
tenth of a millisecond) and, apart from these, as millionths of the rest that a
finer value leaves. Both sums are integers and are put together once a group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of a whole unit, which most inputs are a multiple of.
COST_SCALE = 6
LATENCY_SCALE = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numpy_round(c: Column | str, digits: int) -> Column:
    """Round half to even on the binary value, as ``numpy.round`` does."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def scaled_units(c: Column | str, scale: int) -> Column:
    """The value as a whole number of ``10^-scale`` units (null stays null)."""
    return F.rint(_col(c) * F.lit(float(10**scale))).cast("long")


def unit_sum(c: Column | str, scale: int, weight: Column | None = None) -> Column:
    """Sum of a column in units of ``10^-scale``, exact to a millionth of a unit, as a decimal.

    Nulls are skipped; an all-null group gives null. With a whole ``weight``,
    every value counts that often.
    """
    scaled = _col(c) * F.lit(float(10**scale))
    whole = F.rint(scaled)
    parts = [whole.cast("long"), F.rint((scaled - whole) * 1e6).cast("long")]
    units, millionths = (F.sum(p if weight is None else p * weight).cast("decimal(19,0)") for p in parts)
    return units + millionths * F.lit(Decimal("0.000001"))


def exact_sum(c: Column | str, scale: int, zero_if_empty: bool = True) -> Column:
    """Sum of a double column, the same in any order.

    ``scale`` gives the unit (see ``unit_sum``). Nulls are skipped; an all-null
    group gives 0 unless ``zero_if_empty`` is False.
    """
    total = unit_sum(c, scale).cast("double") / F.lit(float(10**scale))
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total


def exact_mean(c: Column | str, scale: int) -> Column:
    """Mean of the non-null values from an exact sum; null when there are none."""
    return F.try_divide(unit_sum(c, scale).cast("double"), F.count(_col(c)).cast("double")) / F.lit(float(10**scale))


def integer_mean(c: Column | str) -> Column:
    """Mean of a non-null integer column; exact sum, one division."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)).cast("double"))


def weighted_mean(value: Column | str, weight: Column | str, scale: int) -> Column:
    """``sum(value * weight) / sum(weight)`` over rows where both are present.

    ``weight`` is whole, so the numerator is an exact sum. Null when no weight
    remains.
    """
    v, w = _col(value), _col(weight)
    den = F.sum(F.when(v.isNotNull() & w.isNotNull(), w)).cast("double")
    return F.try_divide(unit_sum(v, scale, w).cast("double"), den) / F.lit(float(10**scale))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over complete pairs; null for fewer than two pairs or a constant side.

    Built from the regression moments because ``corr`` raises on a zero
    variance under ANSI mode.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def pct_change(new: Column | str, old: Column | str) -> Column:
    """``(new - old) / old * 100``; null when ``old`` is 0 or null."""
    new, old = _col(new), _col(old)
    return F.try_divide(new - old, old) * F.lit(100.0)
