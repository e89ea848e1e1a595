"""Exact rounding for money and means.

Amounts arrive as doubles holding whole cents. Summing doubles and calling
``round`` can land on the wrong side of a half cent, so sums are taken in
integer cents and means are rounded with integer arithmetic, half away from
zero: ``round(S / n) = sign(S) * ((2|S| + n) div 2n)``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: str | Column) -> Column:
    """Whole cents of a dollar amount (exact for whole-cent inputs)."""
    return F.round(_c(amount) * 100).cast("long")


def money_from_cents(total_cents: str | Column) -> Column:
    return _c(total_cents) / F.lit(100.0)


def rounded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both are integers and the arithmetic stays in longs (``div`` is integral
    division), so the result is exact at any row count. Null when the
    denominator is null or not positive.
    """
    s = _c(numerator).cast("long")
    n = _c(denominator).cast("long")
    whole = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, F.signum(s).cast("long") * whole)


def rounded_mean(total: str | Column, count: str | Column, scale_to: int = 100) -> Column:
    """Mean of integer values ``total / count`` rounded half away from zero to 2 places.

    ``total`` is an integer sum already in hundredths when ``scale_to`` is 1
    (cents), or in units when ``scale_to`` is 100 (passengers). Returns a
    double, null when ``count`` is 0 or null.
    """
    hundredths = rounded_ratio(_c(total).cast("long") * scale_to, count)
    return hundredths / F.lit(100.0)


def round_half_away(x: str | Column, places: int) -> Column:
    """Round a double half away from zero through its decimal text.

    Going through the shortest decimal representation makes 1.005 round to
    1.01, as a person reading the number expects. Values too large for the
    decimal (1e18 and beyond) have no fraction left to round, so they are
    rounded as doubles; NaN and infinities pass through unchanged.
    """
    v = _c(x)
    fits = F.abs(v) < F.lit(1e18)
    return F.when(fits, F.round(v.cast("string").cast("decimal(38,18)"), places).cast("double")) \
        .otherwise(F.round(v, places))
