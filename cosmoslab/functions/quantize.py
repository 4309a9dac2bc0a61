"""Reduced-precision coordinates: 32-bit truncation and IEEE half precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cosmoslab.functions.units import as_col

INT32_LIMIT = 2147483648.0
# Largest finite half-precision value and the point from which values round to infinity.
HALF_MAX = 65504.0
HALF_OVERFLOW = 65520.0


def to_int32(c: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer (-1.9 -> -1); NULL for NULL, NaN or out of range."""
    c = as_col(c)
    ok = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INT32_LIMIT))
    return F.when(ok, c.cast("int"))


def to_half(c: Column | str) -> Column:
    """Nearest IEEE half-precision value (ties to even), as a double.

    The spacing of half-precision values around ``v`` is
    ``2^(max(floor(log2 |v|), -14) - 10)``; rounding ``v`` to that lattice with
    ``rint`` (half to even) gives the correctly rounded value. NULL and NaN give
    NULL; magnitudes from 65520 up round to infinity.
    """
    c = as_col(c).cast("double")
    mag = F.abs(c)
    exponent = F.greatest(F.floor(F.log2(mag)), F.lit(-14))
    quantum = F.pow(F.lit(2.0), exponent - 10)
    rounded = F.rint(c / quantum) * quantum
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
            .when(c == 0, c)
            .when(mag >= F.lit(HALF_OVERFLOW), F.signum(c) * F.lit(float("inf")))
            .otherwise(rounded))
