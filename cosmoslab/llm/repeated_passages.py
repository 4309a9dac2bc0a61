"""Passages of 100 bytes or more that repeat anywhere in a corpus, by sorting sampled suffixes.

As in induced suffix sorting, only suffixes at locally least places are sorted, and
what they share tells the rest: every string of ``LENGTH`` bytes holds such a place,
and equal strings hold it at the same offset. Each sampled suffix travels as a tuple of
hashes, of its first bytes and of all strings that depend on it. One external sort
brings equal ones together, the earliest first. Where suffixes begin alike but then
differ, at the edges of passages, a second and much smaller sort tells the strings
themselves apart. Strings are compared by hashes of 64 bits or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import read_table, stored, text_bytes, whole_groups
from cosmoslab.llm.shingles import mix

LENGTH = 100  # bytes of a repeated string
GRAM = 28  # first bytes of a sampled suffix that decide where suffixes are sampled
BLOCK = 1 << 19  # strings whose hashes are made at once
MANY = 100_000  # suffixes with the same first bytes whose strings one task tells apart
UNPACKED = 16 << 20  # bytes of texts that are unpacked at once
PLACE = np.uint64(2 * BLOCK - 1)

_RANDOM = np.random.default_rng(23)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x2545F4914F6CDD1D


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + LENGTH, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the string of LENGTH bytes at each place that has one."""
    out = np.zeros(max(0, len(data) - LENGTH + 1), dtype=np.uint64)
    for a in range(0, len(out), BLOCK):
        part = data[a:a + BLOCK + LENGTH - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[:len(part)], out=sums[1:])
        out[a:a + BLOCK] = mix((sums[LENGTH:] - sums[:-LENGTH]) * _INVERSE[:len(part) - LENGTH + 1])
    return out


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram, context, text, start, count) of the sampled suffixes of all texts.

    ``count`` strings of LENGTH bytes, the first at ``start``, have their least place there.
    ``gram`` hashes the suffix's first bytes, ``context`` all of these strings together.
    """
    out = []
    for a in range(0, len(data), BLOCK):
        part = data[a:a + BLOCK + LENGTH - 1]
        if len(part) < LENGTH:
            break
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[:len(part)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:len(part) - GRAM + 1])
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, size = LENGTH - GRAM + 1, 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:len(part) - LENGTH + 1], least[width - size:])
        # Strings that end in the text where they begin.
        inside = np.ones(len(least), dtype=bool)
        for end in offsets[slice(*np.searchsorted(offsets, [a + 1, a + len(part)]))].tolist():
            inside[max(0, end - a - LENGTH + 1):end - a] = False
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        at = (least[starts] & PLACE).astype(np.int64)
        cut = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        start, count, at = starts[cut], np.diff(cut, append=len(starts)), at[cut]
        whole = (sums[start + count + LENGTH - 1] - sums[start]) * _INVERSE[start]
        context = mix(whole + (count * LENGTH + at - start).astype(np.uint64) * _SALT)
        text = np.searchsorted(offsets, a + start, side="right") - 1
        out.append((grams[at], context, text, a + start - offsets[text], count))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else tuple(np.empty(0, dtype=np.int64) for _ in range(5))


def _tuples(key: pa.Array, gram: np.ndarray, context: np.ndarray, text: np.ndarray, start: np.ndarray,
            count: np.ndarray) -> pa.RecordBatch:
    """Suffix tuples. Those that an earlier text or place of this batch has too get a gram of their own and a ``count`` below 0."""
    rank = pc.rank(key, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((start, rank[text], context, gram))
    gram, context, text, start, count = (x[order] for x in (gram, context, text, start, count))
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])])[:len(gram)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (rank[text] != rank[text[first]]) | (start != start[first])
    gram[again] = mix(gram[again] + (rank[text[again]] * BLOCK + start[again]).astype(np.uint64) * _SALT)
    return pa.RecordBatch.from_arrays(
        [pa.array(gram.view(np.int64)), pa.array(context.view(np.int64)), key.take(pa.array(text)),
         pa.array(start.astype(np.int32)), pa.array(np.where(again, -count, count).astype(np.int32))],
        names=["gram", "context", "key", "start", "count"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _tuples(batch.column(0), *sampled_suffixes(*text_bytes(batch.column(1))))


def _told_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, key, start, count, again): tuples whose strings an earlier one has too (``again``), and those that only begin like others.

    The rows come in the order of gram, context, key and start. The first and last gram of a
    batch may go on in another, so their tuples count as beginning like others.
    """
    context, key, start = None, None, None  # of the latest group of equal tuples: its first member
    for batch in batches:
        if not len(batch):
            continue
        gram, same = (batch.column(i).to_numpy() for i in (0, 1))
        new = np.concatenate([[context != (gram[0], same[0])], (gram[1:] != gram[:-1]) | (same[1:] != same[:-1])])
        groups = np.flatnonzero(new)
        first = np.concatenate([[-1], groups])[np.cumsum(new)]
        keys, starts = batch.column(2), batch.column(3).to_numpy()
        earliest = pa.concat_arrays([keys, pa.array([key], keys.type)]).take(pa.array(np.where(first < 0, len(batch), first)))
        equal = pc.fill_null(pc.equal(keys, earliest), False).to_numpy(zero_copy_only=False)
        equal |= keys.is_null().to_numpy(zero_copy_only=False) & earliest.is_null().to_numpy(zero_copy_only=False)
        again = ~equal | (starts != np.where(first < 0, -1 if start is None else start, starts[first]))
        next_gram = gram[1:] != gram[:-1]
        of = np.concatenate([[0], np.cumsum(next_gram)])
        several = np.zeros(of[-1] + 1, dtype=bool)
        several[of[1:][new[1:] & ~next_gram]] = True
        several[[0, -1]] = True
        if len(groups):
            key, start = keys[groups[-1]].as_py(), int(starts[groups[-1]])
        context = (gram[-1], same[-1])
        count = batch.column(4).to_numpy()
        again |= count < 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), keys, batch.column(3), pa.array(np.abs(count)), pa.array(again)],
            names=["gram", "key", "start", "count", "again"]).filter(pa.array(again | several[of]))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, key, start, bytes) of each of the places (gram, start, count, many) in rows (key, text, places).

    The bytes hold all strings of the place. Where many suffixes share a gram, each string
    has a row of its own instead, with its hash as the gram.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        places = batch.column(2)
        text = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        gram, start, count, many = (places.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
        rows = np.where(many, count, 1)
        inner = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
        text, gram, start, many = text.repeat(rows), gram.repeat(rows), start.repeat(rows) + inner, many.repeat(rows)
        size = np.where(many, 1, count.repeat(rows)) + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(size)])
        context = data[np.repeat(offsets[text] + start - ends[:-1], size) + np.arange(ends[-1])]
        if many.any():
            gram = np.where(many, _string_hashes(context)[ends[:-1]].view(np.int64), gram)
        context = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(context)])
        yield pa.RecordBatch.from_arrays([pa.array(gram), batch.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                                          context.cast(pa.binary())], names=["gram", "key", "start", "context"])


def _later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (key, start, count) of strings that an earlier row of the same gram has too.

    The input is that of ``_contexts`` in the order of gram, key and start.
    """
    for rows, starts, sizes in whole_groups(batches, 1):
        data, offsets = text_bytes(rows.column(3))
        count = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        value = _string_hashes(data)[offsets[row] + inner]
        group = np.repeat(np.arange(len(starts)), sizes)[row]
        key = pc.rank(rows.column(1), sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)[row]
        at = rows.column(2).to_numpy()[row].astype(np.int64) + inner
        order = np.lexsort((at, key, value, group))
        new = np.concatenate([[True], (value[order][1:] != value[order][:-1]) | (group[order][1:] != group[order][:-1])])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again = np.zeros(len(row), dtype=bool)
        again[order] = (key[order] != key[first]) | (at[order] != at[first])
        found = np.flatnonzero(again)
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(row[found]) > 0)]))[:len(found)]
        length = np.diff(runs, append=len(found))
        yield pa.RecordBatch.from_arrays(
            [rows.column(1).take(pa.array(row[found[runs]])), pa.array(at[found[runs]].astype(np.int32)),
             pa.array(length.astype(np.int32))], names=["key", "start", "count"])


def _packed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, size, packed): texts as compressed bytes, which take less room in a shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], names=["key", "size", "packed"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("size", T.LongType()),
                           T.StructField("packed", T.BinaryType())])
    return docs.select(key, text).mapInArrow(pack, schema)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, text, ...) from rows (key, size, packed, ...)."""
    for batch in batches:
        before = np.cumsum(batch.column(1).to_numpy()) // UNPACKED
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(batch)]
        for rows in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            texts = [pa.decompress(packed, size, "zstd", asbytes=True) if size else b""
                     for size, packed in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.binary()), *rows.columns[3:]],
                                             names=["key", "text", *rows.schema.names[3:]])


def repeated_places(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, places) of the documents with repeated strings; each place has a ``start`` and a ``count`` of strings."""
    field = T.StructField("key", docs.schema[key].dataType)
    gram = T.StructField("gram", T.LongType())
    place = [T.StructField("start", T.IntegerType()), T.StructField("count", T.IntegerType())]
    tuples = T.StructType([gram, T.StructField("context", T.LongType()), field, *place])
    judged = T.StructType([gram, field, *place, T.StructField("again", T.BooleanType())])
    contexts = T.StructType([gram, field, place[0], T.StructField("context", T.BinaryType())])

    found = docs.select(key, text).mapInArrow(_suffixes, tuples)
    # Ranges split a beginning that very many suffixes share.
    judged = stored(found.repartitionByRange("gram", "context").sortWithinPartitions("gram", "context", "key", "start")
                    .mapInArrow(_told_apart, judged), "suffixes")
    again = judged.filter("again").select("key", "start", "count")

    unsure = judged.filter("not again")
    shared = unsure.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram", (F.col("n") > MANY).alias("many"))
    places = (unsure.join(shared, "gram").groupBy(F.col("key").alias("_key"))
              .agg(F.collect_list(F.struct("gram", "start", "count", "many")).alias("places")))
    later = (_packed(docs, key, text).join(places, F.col("key").eqNullSafe(F.col("_key"))).select("key", "size", "packed", "places")
             .mapInArrow(lambda rows: _contexts(_unpacked(rows)), contexts)
             .repartition("gram").sortWithinPartitions("gram", "key", "start")
             .mapInArrow(_later_strings, T.StructType([field, *place])))
    return again.unionByName(later).groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("places"))


def _removed(places: np.ndarray, size: int) -> np.ndarray:
    """For each byte of a text whether one of the places (start, count) covers it."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, places[:, 0], 1)
    np.add.at(steps, places.sum(axis=1) + LENGTH - 1, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) of each row; ``kept`` has the bytes that stay.

    A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
    document with a smaller key, or further left in the same one. Null texts are
    empty; rows that repeat a key count as one document, and a null key comes first.
    """
    schema = T.StructType([docs.schema[key], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for i, places in enumerate(batch.column(2)):
                own = data[offsets[i]:offsets[i + 1]]
                if not places.is_valid:
                    rows.append((len(own), 0, 0, own.tobytes()))
                    continue
                pairs = np.stack([places.values.field(k).to_numpy() for k in (0, 1)], axis=1).astype(np.int64)
                gone = _removed(pairs, len(own))
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                rows.append((len(own), np.count_nonzero(gone), spans, own[~gone].tobytes()))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), pa.schema(
                [("a", pa.int64()), ("b", pa.int64()), ("c", pa.int64()), ("d", pa.binary())]))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    places = repeated_places(docs, key, text).withColumnRenamed("key", "_key")
    return (_packed(docs, key, text).join(places, F.col("key").eqNullSafe(F.col("_key")), "left")
            .select("key", "size", "packed", "places").mapInArrow(lambda rows: cut(_unpacked(rows)), schema))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a hash of what stays."""
    found = without_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
