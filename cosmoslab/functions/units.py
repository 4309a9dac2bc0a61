"""Unit conventions of the simulation output, as Column expressions.

Lengths are stored in comoving kpc/h and shown in comoving Mpc/h; masses are
stored in 1e10 solar masses / h.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# kpc/h -> Mpc/h. Multiplying by 0.001 (rather than dividing by 1000) gives the
# same doubles as the original NumPy code for every coordinate.
KPC_TO_MPC = 0.001
# Hubble parameter of the catalogs, used for the code-mass conversion.
HUBBLE = 0.6774
# Code mass unit in solar masses / h.
MASS_UNIT = 1e10


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN, non-infinite value."""
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(c: Column | str) -> Column:
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def to_mpc(c: Column | str) -> Column:
    """ckpc/h -> cMpc/h as the double product ``c * 0.001``; NaN becomes NULL."""
    return nan_to_null(as_col(c).cast("double") * F.lit(KPC_TO_MPC))


def solar_mass(m: Column | str, h: float = HUBBLE) -> Column:
    """Code mass -> solar masses: ``m * 1e10 / h``."""
    return as_col(m).cast("double") * F.lit(MASS_UNIT) / F.lit(h)


def safe_log10(c: Column | str) -> Column:
    """log10 of a finite positive value, NULL otherwise."""
    c = as_col(c)
    return F.when(finite(c) & (c > 0), F.log10(c))


def array_entry(arr: Column | str, index: int) -> Column:
    """Entry ``index`` (0-based) of an array, NULL when the array is NULL or too short."""
    return F.get(as_col(arr), F.lit(index))
