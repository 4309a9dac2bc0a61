"""Exact fixed-width binning as a native Column expression.

An axis of ``n`` bins over ``[lo, hi]`` has step ``(hi - lo) / n`` and edges
``e_k = lo + k * step``. Bin ``k`` holds ``e_k <= v < e_(k+1)``; the last bin
also holds ``hi``; values outside ``[lo, hi]``, NaN and NULL get no bin.

``floor((v - lo) / step)`` alone disagrees with those edges for values on or
next to an edge, because the division rounds. The expression below takes that
first guess and moves it by one where it falls on the wrong side of an edge,
so every value lands exactly where the edge list puts it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = float | int


def _c(v: Column | str | Number) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


@dataclass(frozen=True)
class Axis:
    """One binned axis: ``bins`` equal bins over the closed range ``[lo, hi]``."""

    lo: float
    hi: float
    bins: int

    def __post_init__(self):
        if self.bins < 1:
            raise ValueError("an axis needs at least one bin")
        if not self.hi > self.lo:
            raise ValueError(f"empty axis range [{self.lo}, {self.hi}]")

    @property
    def step(self) -> float:
        return (self.hi - self.lo) / self.bins

    def edge(self, k: int) -> float:
        return self.hi if k == self.bins else self.lo + k * self.step


def in_range(v: Column | str, lo: Column | Number, hi: Column | Number) -> Column:
    """True when ``lo <= v <= hi``; false for NULL and NaN (NaN sorts above every number)."""
    v = _c(v)
    return v.isNotNull() & ~F.isnan(v) & (v >= _c(lo)) & (v <= _c(hi))


def bin_index(v: Column | str, lo: Column | Number, hi: Column | Number, bins: int) -> Column:
    """Bin of ``v`` on ``bins`` equal bins over ``[lo, hi]``, or NULL when it has none.

    ``lo`` and ``hi`` may be literals or columns (per-file or per-grid ranges).
    """
    return F.when(in_range(v, lo, hi), bin_of_in_range(v, lo, hi, bins))


def bin_of_in_range(v: Column | str, lo: Column | Number, hi: Column | Number, bins: int) -> Column:
    """Bin of a value already known to lie in ``[lo, hi]`` (filter with ``in_range`` first).

    Grids filter rows on the cheap range test and then compute this, so the
    filter never carries the bin arithmetic.
    """
    v, lo_c, hi_c = _c(v), _c(lo), _c(hi)
    n = int(bins)
    step = (hi_c - lo_c) / F.lit(float(n))
    guess = F.least(F.floor((v - lo_c) / step), F.lit(n - 1))
    low_edge = lo_c + guess * step
    high_edge = lo_c + (guess + 1) * step
    exact = (F.when(v < low_edge, guess - 1)
             .when((guess < n - 1) & (v >= high_edge), guess + 1)
             .otherwise(guess))
    return exact.cast("int")


def auto_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a degenerate data range ``[m, m]`` to ``[m - 0.5, m + 0.5]``."""
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))
