"""How quality filters interact: what each removes alone, after others, and in any order.

One pass of a small transducer over the UTF-8 bytes of a text gives all counts that the
filters need: a table tells for each byte what it is, and from that and the byte before
follow the words. Words are told apart in a table of hashes whose equal entries are
compared byte by byte. Documents then shrink to the set of filters they fail, and these
sets are counted, so every order of the filters follows from a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import read_table, text_bytes
from cosmoslab.llm.shingles import mix

FILTERS = "ABCDE"
MIN_WORDS = 200  # A: fewer words
MIN_DISTINCT = 50  # B: a smaller part of the words, in per cent, is distinct
MAX_CAPITALS = 2  # C: more of the characters, in per cent, are capitals
SYMBOLS = b"#$%&*|"  # D: any of these; E is a copy of an earlier text
BLOCK = 1 << 21  # bytes of texts that are read at once, but for longer texts

# What a byte is: part of a word, a capital letter, a symbol, the first byte of a character.
WORD, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8
_KIND = np.full(256, WORD | CHARACTER, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = CHARACTER
_KIND[0x41:0x5B] |= CAPITAL
_KIND[list(SYMBOLS)] |= SYMBOL
_KIND[0x80:0xC0] = WORD


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, in the order of texts, whether it is the first of its kind in its text."""
    size = ends - starts
    letters = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
    place = letters - np.repeat(starts, size)
    spread = mix((place.astype(np.uint64) << np.uint64(8)) + data[letters] + np.uint64(1))
    value = mix(np.add.reduceat(spread, np.cumsum(size) - size) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    a, b = order[:-1][same], order[1:][same]
    # Equal hashes must be equal words: lengths and texts first, then all bytes.
    true = (size[a] == size[b]) & (text[a] == text[b])
    a, b = a[true], b[true]
    inner = np.arange(size[a].sum()) - np.repeat(np.cumsum(size[a]) - size[a], size[a])
    differ = data[np.repeat(starts[a], size[a]) + inner] != data[np.repeat(starts[b], size[b]) + inner]
    if differ.any() or not true.all():
        seen, first = set(), np.zeros(len(starts), dtype=bool)
        for i, (s, e, t) in enumerate(zip(starts.tolist(), ends.tolist(), text.tolist())):
            word = (t, data[s:e].tobytes())
            first[i] = word not in seen
            seen.add(word)
        return first
    first = np.ones(len(starts), dtype=bool)
    first[b] = False
    return first


def byte_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of ``words``, ``distinct`` words, ``capitals``, ``symbols`` and ``characters`` in each text.

    ``offsets`` has where each text begins in ``data`` and where the last one ends.
    """
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    word = (kind & WORD).astype(bool)
    starts = np.flatnonzero(word & (begins[:-1] | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word & (begins[1:] | ~np.concatenate([word[1:], [False]]))) + 1

    def each(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    text = np.searchsorted(offsets, starts, side="right") - 1
    first = _distinct(data, starts, ends, text) if len(starts) else np.empty(0, dtype=bool)
    return {"words": each(starts), "distinct": each(starts[first]), "capitals": each(np.flatnonzero(kind & CAPITAL)),
            "symbols": each(np.flatnonzero(kind & SYMBOL)),
            "characters": np.diff(offsets) - each(np.flatnonzero(~(kind & CHARACTER).astype(bool)))}


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, part, fails) from rows (key, part, text): a bit for each of the first four filters that a text fails."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // BLOCK)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                n = byte_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                fails = ((n["words"] < MIN_WORDS) + 2 * (100 * n["distinct"] < MIN_DISTINCT * n["words"])
                         + 4 * (100 * n["capitals"] > MAX_CAPITALS * n["characters"]) + 8 * (n["symbols"] > 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                                  pa.array(fails.astype(np.int32))], names=["key", "part", "fails"])


def failed_filters(docs: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, part, fails) of each row; bit k of ``fails`` stands for the k-th of ``FILTERS``.

    Null texts are empty and a null part is the empty string. A text is a copy if a row with
    a smaller key has an equal one; rows with a null key are no copies and have none.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("part", T.StringType()),
                           T.StructField("fails", T.IntegerType())])
    counted = docs.select(key, F.coalesce(F.col(part).cast("string"), F.lit("")), text).mapInArrow(_failures, schema)
    whole = F.coalesce(F.col(text), F.lit(""))
    originals = (docs.filter(F.col(key).isNotNull()).groupBy(F.xxhash64(whole).alias("a"), F.crc32(whole.cast("binary")).alias("b"),
                                                             F.octet_length(whole).alias("c"))
                 .agg(F.min(key).alias("key")).select("key", F.lit(True).alias("original")))
    copy = F.col("key").isNotNull() & F.col("original").isNull()
    return counted.join(originals, "key", "left").select("key", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """What each filter removes in each order of all filters, for each value of ``part``.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley): documents left after the step, removed in it, failing its filter
    but removed before, failing it alone; the removed ones with ``labels`` quality 1 and
    toxic 1; and those that its filter removes, summed over all orders. Documents without a
    label are neither good nor toxic. See ``failed_filters`` for odd rows; no rows give none.
    """
    label = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    good, toxic = (F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "toxic"))
    failed = (failed_filters(docs, part, key, text).join(label, "key", "left").select("part", "fails", good, toxic)
              .groupBy("part", "fails").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))

    # What a step removes depends on its filter and the set of filters before it, not on their order.
    size = len(FILTERS)
    states = failed.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(size * 2**size - 1))))
    before, own = F.col("state") % 2**size, F.call_function("shiftleft", F.lit(1), F.floor(F.col("state") / 2**size).cast("int"))
    fails = F.col("fails").bitwiseAND(own) > 0
    gone = F.col("fails").bitwiseAND(before) > 0
    first = F.lit(factorial(size)) / F.bit_count("fails")  # orders in which a filter is the first of those that fail
    totals = states.filter(before.bitwiseAND(own) == 0).groupBy("part", "state").agg(*(
        F.sum(F.when(test, F.col(value)).otherwise(0)).cast("long").alias(name) for name, test, value in (
            ("kept", ~gone & ~fails, "n"), ("removed", ~gone & fails, "n"), ("redundant", gone & fails, "n"),
            ("unique_fails", F.col("fails") == own, "n"), ("good_lost", ~gone & fails, "good"), ("toxic_lost", ~gone & fails, "toxic"))),
        F.sum(F.when(fails, F.col("n") * first)).cast("long").alias("shapley"))
    steps = [(sum(2**FILTERS.index(f) for f in order[:i]) + FILTERS.index(own) * 2**size, "".join(order), i + 1)
             for order in permutations(FILTERS) for i, own in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "state int, filter_order string, step int")
    return (totals.fillna(0).join(F.broadcast(steps), "state")
            .select("part", "filter_order", "step", *[c for c in totals.columns if c not in ("part", "state")]))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interactions of five filters on all documents, by source."""
    return filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
