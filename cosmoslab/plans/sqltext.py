"""Building blocks for the DuckDB reference SQL that tests compare jobs with.

The reference SQL states each job's result a second way, over the same tables
registered as views under their own names. Fragments here are plain text and
are composed into module-level constants next to each job.
"""

from __future__ import annotations


def dbl(x: float) -> str:
    """A double literal that parses to exactly the Python float ``x``."""
    return f"'{float(x)!r}'::DOUBLE"


def latest(table: str, key: str, ts: str = "written_at") -> str:
    """Rows of ``table`` that are the latest delivery of their ``key`` (one copy each)."""
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {ts} DESC) = 1")


def isnan(v: str) -> str:
    """NaN test that holds up against DuckDB's Parquet statistics.

    Parquet min/max statistics leave NaN out, and DuckDB folds ``isnan(x)``
    to false (and ``x <= max`` to true) from them. The text form of the value
    cannot be folded that way.
    """
    return f"(lower(CAST({v} AS VARCHAR)) LIKE '%nan%')"


def notnan(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT {isnan(v)})"


def in_range(v: str, lo: str, hi: str) -> str:
    return f"({notnan(v)} AND {v} >= {lo} AND {v} <= {hi})"


def bin_expr(v: str, lo: float | str, hi: float | str, n: int) -> str:
    """SQL for the bin of ``v`` on ``n`` bins over ``[lo, hi]`` (NULL when none)."""
    lo_s = dbl(lo) if not isinstance(lo, str) else lo
    hi_s = dbl(hi) if not isinstance(hi, str) else hi
    step = f"(({hi_s} - {lo_s}) / {float(n)!r})"
    g = f"least(floor(({v} - {lo_s}) / {step}), {n - 1})"
    return (f"CAST(CASE WHEN {in_range(v, lo_s, hi_s)} THEN "
            f"(CASE WHEN {v} < {lo_s} + {g} * {step} THEN {g} - 1 "
            f"WHEN {g} < {n - 1} AND {v} >= {lo_s} + ({g} + 1) * {step} THEN {g} + 1 "
            f"ELSE {g} END) END AS INTEGER)")


def mpc(c: str) -> str:
    """Scaled coordinate, NaN as NULL."""
    return f"(CASE WHEN {notnan(c)} THEN {c} * 1e-3 END)"
