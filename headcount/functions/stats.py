"""Aggregate expressions with the project's rounding and fitting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean0(col: str | Column) -> Column:
    """Mean rounded half to even to a whole number, as a bigint."""
    return F.bround(F.avg(col), 0).cast("bigint")


def round_even(col: str | Column, digits: int) -> Column:
    """Half-to-even rounding to ``digits`` decimals."""
    return F.bround(col, digits)


def least_squares_sums(x: str | Column, y: str | Column) -> list[Column]:
    """Exact integer sums n, sx, sy, sxy, sxx for a least-squares fit of y on x."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(x.cast("bigint")).alias("_sx"),
        F.sum(y.cast("bigint")).alias("_sy"),
        F.sum((x * y).cast("bigint")).alias("_sxy"),
        F.sum((x * x).cast("bigint")).alias("_sxx"),
    ]


def _exact(x: Column) -> Column:
    """An integer with room for the products of sums over very long histories."""
    return x.cast("decimal(38,0)")


def ratio_half_even(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half to even to ``digits`` decimals, exactly, from integers.

    The quotient is taken in integer arithmetic (floor and remainder), so a tie at the last
    digit is detected exactly rather than through a binary double.
    """
    scale = 10 ** digits
    num, den = _exact(num), _exact(den)
    neg = den < 0
    a = _exact(F.when(neg, -num).otherwise(num) * scale)
    d = F.when(neg, -den).otherwise(den)
    r = F.pmod(a, d)
    # a - r is a multiple of d; decimal division keeps the quotient exact.
    q = (_exact(a - r) / d).cast("long")
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    return (F.when(up, q + 1).otherwise(q).cast("double") / scale)


def fitted_slope(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, digits: int = 2) -> Column:
    """Least-squares slope from exact sums, rounded half to even; 0 when x does not vary."""
    n, sx, sy, sxy, sxx = map(_exact, (n, sx, sy, sxy, sxx))
    den = _exact(n * sxx - sx * sx)
    return F.when(den == 0, F.lit(0.0)).otherwise(ratio_half_even(n * sxy - sx * sy, den, digits))


def fitted_value(x: Column, n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column,
                 digits: int = 2) -> Column:
    """Least-squares fitted value at ``x``, mean(y) + slope * (x - mean(x)), rounded half to
    even; with no variation in x it is the mean of y."""
    x, n, sx, sy, sxy, sxx = map(_exact, (x, n, sx, sy, sxy, sxx))
    den = _exact(n * sxx - sx * sx)
    num = sy * den + _exact(n * sxy - sx * sy) * _exact(n * x - sx)
    return F.when(den == 0, ratio_half_even(sy, n, digits)).otherwise(ratio_half_even(num, n * den, digits))
