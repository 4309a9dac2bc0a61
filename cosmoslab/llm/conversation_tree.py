"""The tree of all beginnings that conversations share, with what sharing them saves.

Each turn becomes an id of ``WIDTH`` bytes, so a conversation is a string of bytes. Each
task puts its conversations into an adaptive radix tree: chains without branches are one
node, and a node's layout grows with its children. Only depths that end a turn are given
out, as partial figures that Spark adds up over all tasks. A beginning that very many
conversations share so reaches the shuffle as one row for each batch.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoslab.llm.common import stored

WIDTH = 16  # bytes of a turn id
NEVER = 2**31 - 1


class _Node:
    """Bytes that all keys below share, the rows that end after them, and children by their next byte.

    Up to 16 children stand in the order of their bytes, up to 48 are found by an index
    of all byte values, and more have a place for each value.
    """

    __slots__ = ("shared", "ends", "bytes", "children")

    def __init__(self, shared: bytes):
        self.shared, self.ends, self.bytes, self.children = shared, [], bytearray(), []

    def child(self, byte: int) -> _Node | None:
        if len(self.children) <= 16:
            i = bisect_left(self.bytes, byte)
            return self.children[i] if i < len(self.bytes) and self.bytes[i] == byte else None
        if len(self.children) <= 48:
            return self.children[self.bytes[byte]] if self.bytes[byte] != 255 else None
        return self.children[byte]

    def put(self, byte: int, node: _Node) -> None:
        """Set the child for ``byte``, changing to the next layout if this one is full."""
        n = len(self.children)
        if self.child(byte) is not None:
            at = bisect_left(self.bytes, byte) if n <= 16 else self.bytes[byte] if n <= 48 else byte
            self.children[at] = node
        elif n < 16:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.children.insert(at, node)
        elif n < 48:
            if n == 16:
                index = bytearray(b"\xff" * 256)
                for i, b in enumerate(self.bytes):
                    index[b] = i
                self.bytes = index
            self.bytes[byte] = n
            self.children.append(node)
        else:
            if n == 48:
                self.children = [None if i == 255 else self.children[i] for i in self.bytes]
                self.bytes = bytearray()
            self.children[byte] = node


def radix_tree(keys: list[bytes]) -> _Node:
    """The tree of all ``keys``; a node's ``ends`` are the positions of its own key in the list."""
    root = _Node(b"")
    for row, key in enumerate(keys):
        node, at = root, 0
        while True:
            if at == len(key):
                node.ends.append(row)
                break
            below = node.child(key[at])
            if below is None:
                below = _Node(key[at:])
                below.ends.append(row)
                node.put(key[at], below)
                break
            shared = below.shared
            if key.startswith(shared, at):
                node, at = below, at + len(shared)
                continue
            same = next((i for i, (a, b) in enumerate(zip(shared, key[at:])) if a != b), len(key) - at)
            upper = _Node(shared[:same])
            below.shared = shared[same:]
            upper.put(below.shared[0], below)
            node.put(key[at], upper)
            node, at = upper, at + same
    return root


def _partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of each beginning in a batch of rows (conv_id, path, sizes, first, leaf).

    ``first`` is the depth from which the conversation stands for its beginnings: above
    it, each of its turns is text that another one has too. ``leaf`` tells whether
    nothing goes on where it ends.
    """
    for batch in batches:
        conv, path, sizes, first, leaf = (c.to_pylist() for c in batch.columns)
        root = radix_tree(path)
        order, stack, out = [], [(root, 0, hashlib.md5(), None)], []
        while stack:  # downwards: the ids of the depths that end a turn
            node, above, digest, parent = stack.pop()
            digest, at, ids = digest.copy(), above, []
            if node is root:
                ids.append((digest.digest(), None, 0))
            while at < above + len(node.shared):
                end = min(above + len(node.shared), at + WIDTH - at % WIDTH)
                digest.update(node.shared[at - above:end - above])
                at = end
                if at % WIDTH == 0:
                    ids.append((digest.digest(), ids[-1][0] if ids else parent, at // WIDTH))
            order.append((node, ids))
            below = ids[-1][0] if ids else parent
            stack += [(c, at, digest, below) for c in node.children if c is not None]
        done = {}
        for node, ids in reversed(order):  # upwards: what is below each of them
            parts = [done.pop(id(c)) for c in node.children if c is not None]
            parts += [(1, conv[r], first[r], 0, int(leaf[r]), r) for r in node.ends]
            count, least, start, saved, leaves, row = zip(*parts)
            count, least, start, saved, leaves, row = sum(count), min(least), min(start), sum(saved), sum(leaves), row[0]
            for own, parent, depth in reversed(ids):
                if depth:
                    saved += sizes[row][depth - 1] * (count - (start <= depth))
                out.append((own, parent, depth, least, count, saved, leaves))
            done[id(node)] = count, least, start, saved, leaves, row
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _FIGURES)], schema=_FIGURES)


_FIGURES = pa.schema([("id", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                      ("n_convs", pa.int64()), ("saved_tokens", pa.int64()), ("n_leaves", pa.int64())])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, ends_sha256) from rows (id, conv_id) in that order; the ids of a node pass one by one."""
    now, digest = None, None
    for batch in batches:
        out = []
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == now:
                digest.update(b",%d" % conv)
                continue
            if now is not None:
                out.append((now, digest.hexdigest()))
            now, digest = node, hashlib.sha256(b"%d" % conv)
        yield _hashes(out)
    if now is not None:
        yield _hashes([(now, digest.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                      names=["id", "ends_sha256"])


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn ids in a row, and the UTF-8 bytes of its texts.

    ``turns`` has rows (conv_id, turn, role, text). A null turn comes first, equal ones go by role and a hash of the text.
    A row whose role and text are null, as well as its turn, stands for a conversation without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    row = F.when(F.coalesce("turn", "role", "text").isNotNull(), F.struct(
        "turn", role.alias("role"), F.md5(text.cast("binary")).alias("text"), turn_id.alias("id"), F.octet_length(text).alias("size")))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    path = F.aggregate("turns", F.lit(b""), lambda path, turn: F.concat(path, turn["id"]))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, from the empty one at depth 0.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256):
    the least conversation that begins so and that of the beginning one turn shorter; how many begin so;
    how many beginnings are one turn longer; how many below have none longer; the bytes that are saved if
    each beginning below is kept once; and the SHA-256 of the ids of those that end here, in order, with
    commas. Null roles and texts are empty. See ``turn_paths`` for the input; without rows there are none.
    """
    paths = stored(turn_paths(turns), "paths")
    schema = "id binary, parent binary, depth long, conv_id long, n_convs long, saved_tokens long, n_leaves long"

    def figures(rows: DataFrame) -> DataFrame:
        return rows.select("conv_id", "path", "sizes", "first", "leaf").mapInArrow(_partial_nodes, schema)

    nodes = stored(figures(paths.withColumns({"first": F.lit(NEVER), "leaf": F.lit(False)})).groupBy("id", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    # The least conversation of a beginning is also that of all its longer ones.
    stands = nodes.groupBy("conv_id").agg(F.min("depth").cast("int").alias("first"),
                                          F.max_by(F.col("n_children") == 0, "depth").alias("leaf"))
    stands = paths.join(stands, "conv_id", "left").fillna({"first": NEVER, "leaf": False})
    below = figures(stands).groupBy("id").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    ends = (paths.select(F.unhex(F.md5("path")).alias("id"), "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
            .mapInArrow(_ends, "id binary, ends_sha256 string"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "id").join(ends, "id", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
