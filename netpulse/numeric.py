"""Exact rounding helpers.

Every published figure is rounded half up (away from zero) from the *exact*
mean or ratio.  Averaging doubles and then rounding can land on the wrong side
of a tie (``avg`` of 1.125 and 1.135 is not exactly 1.13), so means are taken
over a decimal image of the values and ratios over integer counts.  Both stay
inside Spark's built-in, code-generated expressions and aggregate partially on
the map side like a plain ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal image of a measure: 12 integer digits and 6 fractional digits cover
# every feed value (they carry at most two decimals) while keeping the
# per-row value long-backed, so sums and means stay exact.  A group with any
# value beyond that is summed in doubles instead.
MEASURE_DECIMAL = DecimalType(18, 6)
# Decimal image used to round a single computed double (a deviation, a
# ratio): wide enough that the double's shortest decimal text is kept whole.
ROUNDING_DECIMAL = DecimalType(38, 18)

NAN = float("nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str) -> Column:
    """The column's decimal value; NULL where it does not fit."""
    return _col(c).try_cast(MEASURE_DECIMAL)


def _inexact(c: Column) -> Column:
    """Aggregate: whether some value of the group has no exact decimal image."""
    return F.max(~as_decimal(c).cast("double").eqNullSafe(c.cast("double"))).eqNullSafe(True)


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero on its decimal value, keeping NaN."""
    c = _col(c)
    dec = F.round(c.try_cast(ROUNDING_DECIMAL), places).cast("double")
    return F.when(F.isnan(c), F.lit(NAN)).otherwise(F.coalesce(dec, c))


def decimal_round(c: Column, places: int = 2) -> Column:
    """Round a decimal expression half up and return a double."""
    return F.round(c, places).cast("double")


def has_nan(c: Column | str) -> Column:
    """Aggregate: true when any value of the group is NaN."""
    return F.max(F.isnan(_col(c))).eqNullSafe(True)


def mean_r(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values rounded half up.

    NULLs are left out; a NaN value makes the mean NaN; an all-NULL group
    gives NULL.
    """
    c = _col(c)
    exact = F.when(_inexact(c), round_half_up(F.avg(c.cast("double")), places)).otherwise(
        F.round(F.avg(as_decimal(c)), places).cast("double")
    )
    return F.when(has_nan(c), F.lit(NAN)).otherwise(exact)


def sum_r(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum of the non-NULL values rounded half up."""
    c = _col(c)
    exact = F.when(_inexact(c), round_half_up(F.sum(c.cast("double")), places)).otherwise(
        F.round(F.sum(as_decimal(c)), places).cast("double")
    )
    return F.when(has_nan(c), F.lit(NAN)).otherwise(exact)


def mean_exact(c: Column | str) -> Column:
    """Aggregate: unrounded mean, computed exactly and returned as a double."""
    c = _col(c)
    exact = F.when(_inexact(c), F.avg(c.cast("double"))).otherwise(F.avg(as_decimal(c)).cast("double"))
    return F.when(has_nan(c), F.lit(NAN)).otherwise(exact)


def pct_r(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half up from integer counts; 0 if whole is 0.

    Integer arithmetic only: ``floor((200 * 10^p * part + whole) / (2 * whole))``
    is the half-up rounding of the exact ratio, in units of ``10^-p`` percent,
    for non-negative counts.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    scale = 10**places
    num = part * (200 * scale) + whole
    den = F.greatest(whole * 2, F.lit(1).cast("long"))
    units = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(whole > 0, units / F.lit(float(scale))).otherwise(F.lit(0.0))


def count_true(c: Column | str) -> Column:
    """Aggregate: rows where the boolean is true (NULL and false do not count)."""
    return F.count_if(_col(c).eqNullSafe(True))

