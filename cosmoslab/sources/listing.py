"""The snapshot's file listing: latest entries, file selection and sampling.

A listing row describes one file as found on disk. A rewritten file is listed
again with a later ``modified_at``; an exactly repeated line is one entry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoslab.operators.deliveries import latest_rows

LISTING_COLS = ("path", "n_bytes", "n_dm_declared", "n_gas_declared")


def latest_listing(listing: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per ``key`` (file id or path): its entry with the latest ``modified_at``."""
    cols = [c for c in ("file_id", *LISTING_COLS) if c != key and c in listing.columns]
    return latest_rows(listing, key, cols, ts="modified_at")


def readable(listing: DataFrame) -> DataFrame:
    """Entries whose header could be read (both declared counts present)."""
    return listing.where(F.col("n_dm_declared").isNotNull() & F.col("n_gas_declared").isNotNull())


def select_files(listing: DataFrame, id_range: tuple[int, int] | None = (0, 600),
                 ids: Iterable[int] | None = None, pattern: str | None = None) -> DataFrame:
    """Restrict the latest listing to an id range ``[a, b)``, an id list or a path glob.

    Exactly one selector applies: ``pattern`` if given, else ``ids``, else
    ``id_range``. Returns ``(file_id, path, n_bytes, modified_at)``.
    """
    cur = latest_listing(listing)
    if pattern is not None:
        cond = F.col("path").rlike(glob_to_regex(pattern))
    elif ids is not None:
        cond = F.col("file_id").isin([int(i) for i in ids])
    else:
        a, b = id_range
        cond = (F.col("file_id") >= a) & (F.col("file_id") < b)
    return cur.where(cond).select("file_id", "path", "n_bytes", "modified_at")


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob (``*``, ``?``, ``[...]``) into an anchored Java regex."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end < 0:
                out.append("\\[")
            else:
                body = pattern[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = end
        else:
            out.append("\\" + ch if ch in ".^$+{}()|\\" else ch)
        i += 1
    out.append("$")
    return "".join(out)


def seeded_uniform(key: F.Column, seed: int) -> F.Column:
    """A value in [0, 1) that depends only on ``key`` and ``seed``.

    Built from the 64-bit xxhash of the pair, so it is the same on every
    executor and for any partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), key)
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))


def sample_files(listing: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Draw ``min(k, n)`` distinct readable files, each equally likely, repeatably for ``seed``.

    Ordering candidates by a seeded hash is a random permutation; the first
    ``k`` of it are the draw. The limit is the sampling itself.
    """
    cands = readable(latest_listing(listing)).select("file_id")
    return (cands.withColumn("_u", seeded_uniform(F.col("file_id"), seed))
            .orderBy("_u", "file_id").limit(int(k)).select("file_id"))
