"""Near-duplicate documents by a chosen-path similarity join.

Each of several independent trees sends a document down the path of its minwise
shingles: documents that share the first chosen shingle share a node, and a node
with too many of them branches by the next chosen shingle. Similar documents
choose alike, so they meet in a small node of some tree. Documents of crowded
nodes, which may part while these branch, also go through many more trees. In a
node all are compared by sketches, and its best pairs are confirmed on their full
shingle sets. Where that leaves similar documents in separate groups, the node's
documents are compared on the full sets, all with all. A node too large for one
task is dealt over several, so that any two of its documents that are still in
separate groups meet in one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import blocks, read_table, stored, whole_groups
from cosmoslab.llm.components import components
from cosmoslab.llm.shingles import shingle_sets

TREES, DEPTH = 10, 5  # a pair of similarity 0.75 misses all first nodes once in a million
NODE = 1000  # documents that a node may hold before it branches; very long ones count as several
LONG = 4000  # shingles of a document that count as one more
HASHES = 144  # minwise values in a sketch, four bits of each to compare and four more to tell nodes apart
CHOICES = 4  # sketch values that agree in a node of the further trees; a pair at 0.75 misses all 36 once in 900,000
SMALL = 5  # documents of a node that are all compared at once
COMPARED = 256  # documents whose sketches are compared with all others of a node at a time
COLUMNS = 4096  # shingles whose documents are counted at a time
SIMILARITY = 75  # per cent of the union that two sets must share
DOUBT = 0.15  # how far a sketch may fall below the similarity: four standard deviations

_FACTORS = np.random.default_rng(11).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(half), 4096):
        np.minimum(least, (_FACTORS[:, None] * half[None, a:a + 4096]).min(axis=1), out=least)
    return least


def _paths(least: np.ndarray) -> np.ndarray:
    """Node of each tree and depth, for rows of minwise values."""
    chosen = least[:, :TREES * (HASHES // TREES)].reshape(len(least), TREES, -1)[:, :, :DEPTH].astype(np.uint64)
    node = np.arange(1, TREES + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    out = np.empty((len(least), TREES, DEPTH), dtype=np.uint64)
    for d in range(DEPTH):
        node = (node ^ chosen[:, :, d]) * np.uint64(0xBF58476D1CE4E5B9)
        node = node ^ (node >> np.uint64(29))
        out[:, :, d] = node
    return out.reshape(len(least), TREES * DEPTH).view(np.int64)


def _sketches(least: np.ndarray) -> np.ndarray:
    """Four bits of each minwise value, packed into bytes, then four more of each."""
    bits = (least ^ (least >> np.uint32(9)) ^ (least >> np.uint32(17))).astype(np.uint8)
    nibbles = np.stack([bits & 15, bits >> 4], axis=1).reshape(len(least), HASHES, 2)
    return nibbles[:, :, 0] | nibbles[:, :, 1] << 4


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, set_key, nodes, sketch) of each row; equal sets have equal ``set_key``.

    A text without words has no ``set_key``, nodes or sketch.
    """
    schema = T.StructType([docs.schema[key], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_key", T.BinaryType()), T.StructField("nodes", T.ArrayType(T.LongType())),
                           T.StructField("sketch", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in blocks(texts):
                sets = shingle_sets(texts[a:b])
                least = np.stack([_minwise(s) for s in sets])
                nodes, sketches = _paths(least), _sketches(least)
                empty = np.array([not len(s) for s in sets])
                keys = [_set_key(s) for s in sets]
                offsets = np.arange(0, nodes.size + 1, nodes.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes.reshape(-1)), mask=pa.array(empty)),
                    pa.array([None if e else s.tobytes() for s, e in zip(sketches, empty)], pa.binary())],
                    names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of documents from their sketches (64-bit words on the last axis)."""
    same = np.zeros(np.broadcast_shapes(a.shape, b.shape)[:-1], dtype=np.uint8)
    for w in range(a.shape[-1]):
        x = a[..., w] ^ b[..., w]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        same += np.uint8(16) - np.bitwise_count(x & np.uint64(0x1111111111111111))
    return (same / np.float32(HASHES) - 1 / 16) / (1 - 1 / 16)


def _forest(weights: np.ndarray) -> np.ndarray:
    """Row pairs of the heaviest spanning forest over a symmetric matrix; weights above 0 are links."""
    n = len(weights)
    near, link = np.zeros(n, dtype=np.float32), np.zeros(n, dtype=np.int64)
    outside, at, forest = np.ones(n, dtype=bool), 0, []
    for _ in range(n - 1):
        outside[at] = False
        closer = outside & (weights[at] > near)
        near[closer], link[closer] = weights[at][closer], at
        at = int(np.where(outside, near, -1).argmax())
        if near[at] > 0:
            forest.append((at, link[at]))
    return np.array(forest, dtype=np.int64).reshape(-1, 2)


def _promising(sketches: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of a node, 0 where no link is likely."""
    like = _likeness(sketches[:, None], sketches[None])
    np.fill_diagonal(like, 0)
    like[like < SIMILARITY / 100 - DOUBT] = 0
    return like


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def _best_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (u, v) to confirm, from rows (node, part, set_key, sketch): all of small nodes, a forest of the best of others.

    A row with a ``node`` alone names one that has more promising pairs.
    """
    for rows, starts, sizes in whole_groups(batches, 2):
        sketches = _sketch_rows(rows.column(3))
        found = [np.empty((0, 2), dtype=np.int64)]
        for n in range(2, SMALL + 1):  # many nodes at once
            at = starts[sizes == n]
            found += [np.stack([at + i, at + j], axis=1) for i in range(n) for j in range(i + 1, n)]
        small = np.concatenate(found)
        found = [small[_likeness(sketches[small[:, 0]], sketches[small[:, 1]]) >= SIMILARITY / 100 - DOUBT]]
        unfinished = []
        for a, n in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            like = _promising(sketches[a:a + n])
            links = _forest(like)
            found.append(a + links)
            if np.count_nonzero(like) > 2 * len(links):
                unfinished.append(rows.column(0)[a])
        pairs, keys = np.concatenate(found), rows.column(2)
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(pairs[:, 0])), keys.take(pa.array(pairs[:, 1])),
                                          pa.nulls(len(pairs), pa.int64())], names=["u", "v", "node"])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(unfinished), pa.binary()), pa.nulls(len(unfinished), pa.binary()),
                                          pa.array(unfinished, pa.int64())], names=["u", "v", "node"])


def _still_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, part, set_key, root) that look similar to a set of another component in their node.

    The input has the sketch as a fifth column.
    """
    for rows, starts, sizes in whole_groups(batches, 2):
        sketches, roots = _sketch_rows(rows.column(4)), rows.column(3).to_numpy()
        apart = np.zeros(len(rows), dtype=bool)
        for a, n in zip(starts.tolist(), sizes.tolist()):
            _, component, counts = np.unique(roots[a:a + n], return_inverse=True, return_counts=True)
            few = np.flatnonzero(component != counts.argmax())  # the largest component is not compared with itself
            for at in np.split(few, range(COMPARED, len(few), COMPARED)):
                like = _likeness(sketches[a + at][:, None], sketches[None, a:a + n]) >= SIMILARITY / 100 - DOUBT
                like &= component[at][:, None] != component[None]
                apart[a + at] |= like.any(axis=1)
                apart[a:a + n] |= like.any(axis=0)
        yield rows.select([0, 1, 2, 3]).filter(pa.array(apart))


def _shared(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two of n sets have in common; ``values`` holds the sets one after the other."""
    n = len(sizes)
    distinct, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(n), sizes), counts > 1
    row, at = row[common[at]], (np.cumsum(common) - 1)[at[common[at]]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(at, [low, low + COLUMNS])
        holds = np.zeros((n, COLUMNS), dtype=np.float32)
        holds[row[a:b], at[a:b] - low] = 1
        shared += holds @ holds.T
    return shared


def _true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) between the components of each node, from rows (node, part, set_key, root, shingles).

    All pairs are compared on their full sets; as many links are given as it takes to join what belongs together.
    """
    for rows, starts, sizes in whole_groups(batches, 2):
        found = [np.empty((0, 2), dtype=np.int64)]
        for a, n in zip(starts.tolist(), sizes.tolist()):
            sets, roots = rows.column(4).slice(a, n), rows.column(3).slice(a, n).to_numpy()
            lengths = sets.value_lengths().to_numpy()
            shared = _shared(sets.flatten().to_numpy(), lengths)
            union = lengths[:, None] + lengths[None] - shared
            same = roots[:, None] == roots[None]
            weights = np.where(same, 2, np.where(100 * shared >= SIMILARITY * union, 1, 0))
            np.fill_diagonal(weights, 0)
            links = _forest(weights)
            found.append(a + links[~same[links[:, 0], links[:, 1]]])
        pairs, keys = np.concatenate(found), rows.column(2)
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(pairs[:, 0])), keys.take(pa.array(pairs[:, 1]))], names=["u", "v"])


def node_members(sets: DataFrame) -> DataFrame:
    """(node, part, parts, set_key, weight): the documents that share a node.

    ``sets`` has one row (set_key, weight, nodes, sketch) for each distinct set.
    Nodes that are still too large at the last depth, or in a further tree, hold
    nearly equal sets; they are cut into ``parts``, and the node's first set stands in
    each, which links most of them. ``_meetings`` brings the others together.
    """
    def whole(rows: DataFrame) -> DataFrame:
        return rows.select("node", F.lit(0).alias("part"), F.lit(1).alias("parts"), "set_key", "weight")

    def sizes(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(F.sum("weight").alias("n"), F.count("*").alias("sets")).filter("sets > 1")

    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("nodes", t * DEPTH + 1, DEPTH))
    tops = sets.select("set_key", "weight", F.explode(trees).alias("path")).withColumn("node", F.col("path")[0])
    counts = sizes(tops)
    members = whole(tops.join(counts.filter(F.col("n") <= NODE), "node"))

    # Crowded nodes branch by the next chosen shingle, until none is left.
    crowded = stored(tops.join(counts.filter(F.col("n") > NODE).select("node"), "node"), "crowded")
    if not crowded.isEmpty():
        members = members.unionByName(_in_parts(_further_nodes(sets.join(crowded.select("set_key").distinct(), "set_key"))))
    for depth in range(1, DEPTH):
        if crowded.isEmpty():
            break
        branches = crowded.withColumn("node", F.col("path")[depth])
        if depth == DEPTH - 1:
            members = members.unionByName(_in_parts(branches.select("node", "set_key", "weight")))
            break
        counts = sizes(branches)
        members = members.unionByName(whole(branches.join(counts.filter(F.col("n") <= NODE), "node")))
        crowded = stored(branches.join(counts.filter(F.col("n") > NODE).select("node"), "node"), "crowded")
    return members


def _further_nodes(sets: DataFrame) -> DataFrame:
    """(node, set_key, weight) of more trees, each by ``CHOICES`` values of the sketch that no other tree uses.

    All eight bits of a value count: with four, unlike documents would share nodes
    by chance, and ever more of them as crowded documents grow in number.
    """
    size = CHOICES // 2  # bytes
    tree = F.explode(F.sequence(F.lit(0), F.lit(HASHES // CHOICES - 1))).alias("tree")
    values = [F.substring("sketch", F.col("tree") * size + first, F.lit(size)) for first in (1, HASHES // 2 + 1)]
    return sets.select("set_key", "weight", "sketch", tree).select(
        F.xxhash64("tree", *values).alias("node"), "set_key", "weight")


def _in_parts(rows: DataFrame) -> DataFrame:
    """Members of nodes of any size, from rows (node, set_key, weight)."""
    counts = rows.groupBy("node").agg(F.sum("weight").alias("n"), F.count("*").alias("sets"),
                                      F.min("set_key").alias("leader")).filter("sets > 1")
    parts = F.ceil(F.col("n") / NODE).cast("int").alias("parts")
    part = F.when(F.col("set_key") == F.col("leader"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.hash("node", "set_key"), parts)))  # each node separates other pairs
    return rows.join(counts, "node").select("node", F.explode(part).alias("part"), parts, "set_key", "weight")


def _meetings(rows: DataFrame) -> DataFrame:
    """(node, part, set_key, root, sketch) in which any two rows of a node with different roots share a part.

    ``rows`` has (node, set_key, weight, root, sketch). The node's largest component is cut
    into slices, and so are all others together. Each slice of the others meets every
    slice; those of the largest component do not meet each other.
    """
    roots = rows.groupBy("node", "root").agg(F.sum("weight").alias("n"))
    nodes = (roots.groupBy("node").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots"))
             .filter("roots > 1").select("node", F.col("main.root").alias("main"), F.ceil(F.col("main.n") / NODE).alias("first"),
                                         F.ceil((F.col("n") - F.col("main.n")) / NODE).alias("others")))
    in_main, slices = F.col("root") == F.col("main"), F.col("first") + F.col("others")
    place = F.xxhash64("set_key")
    own = F.when(in_main, F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "others"))
    met = F.sequence(F.when(in_main, F.col("first")).otherwise(F.lit(0).cast("long")), slices - 1)
    return (rows.join(nodes, "node").withColumns({"own": own, "slices": slices, "met": met})
            .select("node", "set_key", "root", "sketch", "own", "slices", F.explode("met").alias("met"))
            .select("node", (F.least("own", "met") * F.col("slices") + F.greatest("own", "met")).alias("part"),
                    "set_key", "root", "sketch"))


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node", "part").sortWithinPartitions("node", "part")


def linked_sets(sets: DataFrame, wanted_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) of each set with a link; ``wanted_sets`` gives (set_key, shingles) for rows of set_key.

    First the best pairs of each node are confirmed. Sets that still resemble one
    of another component in their node are then compared there, all with all, on
    their full shingles. In nodes cut into parts this goes for sets of all parts.
    """
    sketches = sets.select("set_key", F.substring("sketch", 1, HASHES // 2).alias("sketch"))
    members = stored(node_members(sets).join(sketches, "set_key"), "members")
    best = stored(_by_node(members.select("node", "part", "set_key", "sketch"))
                  .mapInArrow(_best_links, "u binary, v binary, node long"), "pairs")
    pairs = best.filter("u is not null").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    tested = pairs.select(F.explode(F.array("u", "v")).alias("set_key")).distinct()
    roots = stored(components(confirmed(pairs, wanted_sets(tested))), "roots")

    unfinished = best.filter("node is not null").select("node").distinct()
    rows = members.join(unfinished, "node", "left_semi").filter("parts = 1").unionByName(
        members.filter("parts > 1").withColumn("part", F.lit(0)).dropDuplicates(["node", "set_key"]))
    root = F.xxhash64(F.coalesce("root", "set_key")).alias("root")
    rows = stored(rows.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .select("node", F.col("part").cast("long"), "parts", "set_key", "weight", root, "sketch"), "rooted")
    rows = (rows.filter("parts = 1").select("node", "part", "set_key", "root", "sketch")
            .unionByName(_meetings(rows.filter("parts > 1"))))
    apart = stored(_by_node(rows).mapInArrow(_still_apart, "node long, part long, set_key binary, root long"), "apart")
    if apart.isEmpty():
        return roots
    full = wanted_sets(apart.select("set_key").distinct())
    links = stored(_by_node(apart.join(full, "set_key").select("node", "part", "set_key", "root", "shingles"))
                   .mapInArrow(_true_links, "u binary, v binary"), "links")
    if links.isEmpty():
        return roots
    return stored(components(links.unionByName(roots.select(F.col("node").alias("u"), F.col("root").alias("v")))), "roots")


def full_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(set_key, shingles) with the whole sorted set of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in blocks(texts):
                sets = shingle_sets(texts[a:b])
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["set_key", "shingles"])

    return docs.select(text).mapInArrow(run, "set_key binary, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets share enough: 100 * intersection >= 75 * union."""
    u, v = (sets.select(F.col("set_key").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "uv")
    shared = F.size(F.array_intersect("u_set", "v_set"))
    return (pairs.join(u, "u").join(v, "v")
            .select("u", "v", shared.alias("shared"), (F.size("u_set") + F.size("v_set")).alias("total"))
            .filter(100 * F.col("shared") >= SIMILARITY * (F.col("total") - F.col("shared"))).select("u", "v"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of ``docs``.

    Links join texts whose sets of five-word shingles have a similarity of 0.75
    or more. ``component_id`` is the least key that links lead to, the own one
    included; the row with that key is ``kept``. Null, empty and blank texts
    have no shingles and no links. Rows that repeat a key stay or go together.
    """
    signed = stored(signatures(docs, key, text), "signatures")
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(F.min(key).alias("first_key"))
    weight = (1 + F.col("n_shingles") / LONG).cast("int").alias("weight")
    sets = signed.filter("set_key is not null").select("set_key", weight, "nodes", "sketch").dropDuplicates(["set_key"])

    def wanted_sets(wanted: DataFrame) -> DataFrame:
        texts = docs.join(wanted.join(classes, "set_key").select(F.col("first_key").alias(key)).distinct(), key)
        return full_sets(texts, key, text).dropDuplicates(["set_key"])

    roots = linked_sets(sets, wanted_sets).withColumnRenamed("node", "set_key")
    rooted = classes.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    member_of = rooted.join(least, "root").select("set_key", "component_id")
    return (signed.select(key, "n_shingles", "set_key").join(member_of, "set_key", "left")
            .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one that stays of each."""
    return near_duplicates(read_table(spark, root, "documents"))
