"""Byte-level BPE: vectorised splitting, cached pair merging, decoding by offsets.

Splitting follows the usual pattern of byte-level vocabularies: contractions,
then runs of letters, numbers or other signs with one leading space, then white
space that leaves its last character to the next run. Here a small automaton
does it. Each code point is a function from state to state; functions compose
associatively, so all states of a text come from one scan over an array.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import blocks, read_table

# Classes of code points.
LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3

# Symbols the automaton reads. White space differs by whether it is the last of
# a run before something else; an apostrophe by the length of the contraction
# that it could start.
(S_LETTER, S_NUMBER, S_OTHER, S_INNER_SPACE, S_LAST_BLANK, S_LAST_SPACE,
 S_SHORT, S_LONG, S_RESET) = range(9)

# States: what the code point before was part of. OPEN: the next one starts a
# piece. JOIN: a blank that the next run takes along. ONE, TWO: letters that a
# contraction still needs.
OPEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOIN, IN_SPACE, ONE, TWO = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this code point."""
    if symbol == S_RESET:
        return OPEN, True
    if symbol == S_INNER_SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol in (S_LAST_BLANK, S_LAST_SPACE):
        return (JOIN if symbol == S_LAST_BLANK else OPEN), True
    if state in (ONE, TWO):
        return (OPEN if state == ONE else ONE), False
    if symbol in (S_SHORT, S_LONG) and state not in (IN_OTHERS, JOIN):
        return (ONE if symbol == S_SHORT else TWO), True
    run = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return run, state not in (run, JOIN)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols as function numbers, products of functions, their values, and starts."""
    symbols = [tuple(_step(q, s)[0] for q in range(8)) for s in range(9)]
    number = {f: i for i, f in enumerate(dict.fromkeys(symbols))}
    todo = list(number)
    while todo:
        f = todo.pop()
        for g in symbols:
            h = tuple(g[q] for q in f)
            if h not in number:
                number[h] = len(number)
                todo.append(h)
    functions = list(number)
    product = np.array([[number[tuple(g[q] for q in f)] if g in symbols else 0 for g in functions]
                        for f in functions], dtype=np.uint16)
    starts = np.array([[_step(q, s)[1] for s in range(9)] for q in range(8)])
    return (np.array([number[f] for f in symbols], dtype=np.uint16), product,
            np.array(functions, dtype=np.uint8), starts)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)],
                   dtype=np.uint8)
    out[WHITE_SPACE] = SPACE
    return out


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol, by a blocked scan of composed functions."""
    number, product, value, _ = _automaton()
    rows = max(1, int(len(symbols) ** 0.5) // 4)
    columns = -(-len(symbols) // rows)
    padded = np.full(rows * columns, S_RESET, dtype=np.uint8)
    padded[:len(symbols)] = symbols
    steps = number[padded.reshape(columns, rows).T]  # each column is a stretch of the text
    for r in range(1, rows):
        steps[r] = product[steps[r - 1], steps[r]]
    first = np.zeros(columns, dtype=np.uint8)
    for c, f in enumerate(steps[-1, :-1].tolist()):
        first[c + 1] = value[f, first[c]]
    after = value[steps, first[None, :]].T.reshape(-1)
    return np.concatenate([[OPEN], after[:len(symbols) - 1]])


def piece_starts(text: str, breaks: np.ndarray | None = None) -> np.ndarray:
    """Code point offsets at which the pieces of ``text`` start.

    Characters at ``breaks`` are pieces of their own, and no piece or
    lookahead crosses them.
    """
    if not text:
        return np.empty(0, dtype=np.int64)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = _classes()[code]
    if breaks is not None:
        kind[breaks] = SPACE  # white space before a break ends its text
    symbols = np.array([S_LETTER, S_NUMBER, S_OTHER, S_INNER_SPACE], dtype=np.uint8)[kind]
    space = kind == SPACE
    last = space.copy()
    last[:-1] &= ~space[1:]
    last[-1] = False
    symbols[last] = np.where(code[last] == 0x20, S_LAST_BLANK, S_LAST_SPACE)
    for i in np.flatnonzero(code == 0x27).tolist():
        if text[i + 1:i + 2] in ("s", "t", "m", "d") and i + 1 < len(text):
            symbols[i] = S_SHORT
        elif text[i + 1:i + 3] in ("re", "ve", "ll"):
            symbols[i] = S_LONG
    if breaks is not None:
        symbols[breaks] = S_RESET
    return np.flatnonzero(_automaton()[3][_states_before(symbols), symbols])


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


BLOCK = 500_000  # characters split at once; the arrays of a block take about fifty bytes for each

# Rank of a pair that no token joins; bytes of a piece up to which pieces are merged together.
NEVER, SHORT = 1 << 30, 64


class Vocabulary:
    """Ranks of byte strings, with a bounded cache of pieces already merged."""

    CACHE = 200_000  # pieces, about 40 MB in each Python worker

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.cache: dict[str, bytes] = {}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted((self.ranks[t[:i]] * size + self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                       for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pairs, self.joined = (np.array(x, dtype=np.int64) for x in zip(*pairs))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of joined neighbours, ``NEVER`` where the vocabulary lacks them."""
        key = left * len(self.lengths) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], NEVER)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """:meth:`merge` for many short pieces at once, one merge in each piece a turn."""
        sizes = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ids = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        rank = np.full(len(ids), NEVER)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(ids)), first)
            open_ = best >> 32 < NEVER
            at = best[open_] & 0xFFFFFFFF
            keep = np.repeat(open_, np.diff(first, append=len(ids)))
            done.append((piece[~keep], ids[~keep]))
            ids[at] = rank[at]
            keep[at + 1] = False
            new = np.cumsum(keep) - 1
            at = new[at]
            piece, ids, rank = piece[keep], ids[keep], rank[keep]
            rank[at] = NEVER
            changed = np.concatenate([at, at - 1])
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            changed = changed[piece[changed] == piece[changed + 1]]
            rank[changed] = self.pair_ranks(ids[changed], ids[changed + 1])
        piece, ids = (np.concatenate(x) for x in zip(*done))
        data = ids[np.argsort(piece, kind="stable")].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbours with the lowest rank first, the leftmost of equals, until none is left."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        rank = self.ranks.get
        end = list(range(1, len(piece) + 1))  # of the part that starts here
        before = list(range(-1, len(piece) - 1))
        heap = [(r, i) for i in range(len(piece) - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            middle = end[i]
            if middle <= i or middle >= len(piece) or rank(piece[i:end[middle]]) != r:
                continue  # one of the two parts has changed since
            end[i], end[middle] = end[middle], 0
            if end[i] < len(piece):
                before[end[i]] = i
                if (s := rank(piece[i:end[end[i]]])) is not None:
                    heapq.heappush(heap, (s, i))
            if before[i] >= 0 and (s := rank(piece[before[i]:end[i]])) is not None:
                heapq.heappush(heap, (s, before[i]))
        out, i = [], 0
        while i < len(piece):
            out.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        joined = "\0".join(texts)
        breaks = np.cumsum([len(t) + 1 for t in texts])[:-1] - 1
        starts = piece_starts(joined, breaks)
        at_break = np.searchsorted(starts, breaks)
        ends = np.delete(np.append(starts[1:], len(joined)), at_break).tolist()
        starts = np.delete(starts, at_break).tolist()
        pieces = [joined[a:b] for a, b in zip(starts, ends)]
        if len(self.cache) > self.CACHE:
            self.cache.clear()
        found = list(map(self.cache.get, pieces))
        if missing := [i for i, x in enumerate(found) if x is None]:
            self.learn({pieces[i] for i in missing})
            for i in missing:
                found[i] = self.cache[pieces[i]]
        tokens = _bounds(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4)
        bounds = tokens[np.concatenate([[0], at_break - np.arange(len(breaks)), [len(pieces)]])]
        return np.frombuffer(b"".join(found), dtype=np.int32), np.diff(bounds)

    def learn(self, pieces: set[str]) -> None:
        """Merge new pieces into the cache."""
        new = {p: p.encode() for p in pieces}
        short = [p for p, x in new.items() if len(x) <= SHORT and x not in self.ranks]
        if short:
            self.cache.update(zip(short, self.merge_all([new[p] for p in short])))
        for p in new.keys() - set(short):  # whole tokens and long pieces
            self.cache[p] = np.array(self.merge(new[p]), dtype=np.int32).tobytes()

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes of tokens laid at their offsets; ``ends`` are the tokens' end offsets."""
        if not len(ids):
            return np.empty(0, dtype=np.uint8)
        lengths = self.lengths[ids]
        at = np.arange(int(ends[-1]) - int(ends[0]) + int(lengths[0]))
        return self.bytes[at + np.repeat(self.offsets[ids] - (ends - lengths - (ends[0] - lengths[0])), lengths)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The rank file ``path``, read once in each Python process."""
    return Vocabulary(path)


def encode(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each text: (key, token_ids, token_ends).

    ``token_ends`` holds the byte offset in the text at which each token ends.
    A null text counts as empty and has empty arrays. Repeated rows are encoded
    each. Every executor needs ``rank_file`` at the same path.
    """
    schema = T.StructType([df.schema[key], T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("token_ends", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in blocks(texts, BLOCK):
                ids, counts = words.encode(texts[a:b])
                bounds = _bounds(counts)
                ends = _bounds(words.lengths[ids])
                ends = ends[1:] - np.repeat(ends[bounds[:-1]], counts)
                offsets = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32()))],
                    names=[key, "token_ids", "token_ends"])

    return df.select(key, text).mapInArrow(run, schema)


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, to the output of :func:`encode`."""
    schema = T.StructType([*df.schema.fields, T.StructField("decoded", T.BinaryType())])
    ids_at, ends_at = df.columns.index("token_ids"), df.columns.index("token_ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids, ends = (part.column(i).flatten().to_numpy() for i in (ids_at, ends_at))
                bounds = _bounds(part.column(ids_at).value_lengths().to_numpy())
                out = [words.decode(ids[x:y], ends[x:y]).tobytes() for x, y in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], names=schema.names)

    return df.mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes.

    ``rank_file`` defaults to the multilingual ranks in the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_table(spark, root, "documents"), rank_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encoded, rank_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
