"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs. Permuted by their places and
multiplied, three letter vectors make the vector of a trigram; their sum over a
text is the text's profile. Profiles of labelled texts, summed, are a language's
prototype, and a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import blocks, read_table

DIMENSIONS = 1024
LETTERS = 4096  # random vectors; rarer letters share them by their code point
TRAINING_ROWS = 3000  # labelled rows of each language that are used at most
UNKNOWN = "und"

_SIGNS = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, DIMENSIONS))
_PLACED = [np.roll(_SIGNS, k, axis=1) for k in range(3)]


def _letters(text: str) -> np.ndarray:
    """Letters in lower case as numbers from 1, with single zeros for whatever stands between them."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = _letter_table()
    letters = table[np.minimum(code, len(table) - 1)]
    return letters[(letters > 0) | np.concatenate([[True], letters[:-1] > 0])]


_TABLE: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _TABLE:
        code = np.arange(0x323B0)  # the end of the assigned letters
        letter = np.fromiter((chr(c).isalpha() for c in code), dtype=bool, count=len(code))
        _TABLE.append(np.where(letter, code % (LETTERS - 1) + 1, 0).astype(np.int64))
    return _TABLE[0]


def profiles(texts: list[str]) -> np.ndarray:
    """The sum of trigram vectors for each text, scaled to length 1; zeros for a text without letters."""
    letters = [_letters(f" {t} ") for t in texts]
    joined = np.concatenate(letters)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in letters])
    code = (joined[:-2] * LETTERS + joined[1:-1]) * LETTERS + joined[2:]
    inside = (row[2:] == row[:-2]) & (joined[1:-1] > 0)
    code, row = code[inside], row[:-2][inside]
    grams = np.unique(code)
    counts = np.bincount(row * len(grams) + np.searchsorted(grams, code), minlength=len(texts) * len(grams))
    counts = counts.reshape(len(texts), len(grams)).astype(np.float32)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for a in range(0, len(grams), 4096):
        part = grams[a:a + 4096]
        bound = (_PLACED[2][part // LETTERS**2] * _PLACED[1][part // LETTERS % LETTERS] * _PLACED[0][part % LETTERS])
        out += counts[:, a:a + 4096] @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


def _profile_blocks(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
    for a, b in blocks(texts, 500_000):
        for c in range(a, b, 256):
            yield c, min(b, c + 256), profiles(texts[c:min(b, c + 256)])


def prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language, from ``labelled`` rows with neither column null.

    At most ``TRAINING_ROWS`` rows of a language are used, about evenly drawn by
    a hash of the text. Tasks add up the profiles; the driver gets one vector of
    each task and language.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    share = rows.groupBy(lang).agg((F.lit(float(TRAINING_ROWS)) / F.count("*")).alias("share"))
    drawn = rows.join(F.broadcast(share), lang).filter(
        F.pmod(F.xxhash64(text), F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for a, b, found in _profile_blocks(batch.column(1).to_pylist()):
                for name in set(langs[a:b]):
                    sums[name] = sums.get(name, 0) + found[langs[a:b] == name].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(
            [x.tolist() for x in sums.values()], pa.list_(pa.float64()))], names=["lang", "profile"])

    parts = drawn.select(lang, text).mapInArrow(run, "lang string, profile array<double>")
    total = (parts.select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at")
             .agg(F.sum("value").alias("value")).groupBy("lang")
             .agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("profile")))
    found = {r["lang"]: np.array(r["profile"]) for r in total.collect()}
    return {name: (x / (np.linalg.norm(x) or 1)).astype(np.float32) for name, x in sorted(found.items())}


def identify(df: DataFrame, languages: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 at least) to each row.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where no language was learned. Of equal cosines the first
    language in alphabetical order wins.
    """
    schema = T.StructType([*(f for f in df.schema.fields if f.name not in ("lang_pred", "score")),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    keep = schema.names[:-2]
    names = np.array([*languages, UNKNOWN], dtype=object)
    matrix = np.stack([*languages.values(), np.zeros(DIMENSIONS, dtype=np.float32)], axis=1)
    at = keep.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, _, found in _profile_blocks([t or "" for t in batch.column(at).to_pylist()]):
                cosines = found @ matrix
                cosines[:, -1] = -2
                choice = cosines.argmax(axis=1)
                choice[~found.any(axis=1)] = len(names) - 1
                best.append(names[choice])
                score.append(np.clip(cosines[np.arange(len(found)), choice], 0, 1))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate(best), pa.string()),
                     pa.array(np.concatenate(score).astype(np.float64))], names=schema.names)

    return df.select(*keep).mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all rows, by their key, that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, having learned from the labels of those not held out."""
    docs = read_table(spark, root, "documents")
    languages = prototypes(docs.filter(~F.coalesce(held_out(), F.lit(False))))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
