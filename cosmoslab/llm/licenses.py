"""License mentions and texts, found by a positional index of rare words.

Each template is indexed by its rarest words and their places. A file's words
are looked up in that index; every hit proposes where the template would start.
Starts on which several postings agree are verified: one of the template's
mandatory phrases must stand exactly there, so one changed word does no harm.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import read_table

# Phrases that name a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening or characteristic sentences of well-known licenses and notices.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in "
              "compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-sa": "licensed under cc by sa",
    "cc-by-nd": "licensed under cc by nd",
    "cc0": "cc0 1 0 universal",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

RARE = 6  # indexed words of a template
AGREE = 2  # of them, or all if fewer are indexed, that must propose the same start
MANDATORY = 5  # words of a phrase of which one must stand in a file as in the template

# Everything but ASCII letters, digits and non-ASCII bytes parts words; A-Z become a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only) as UTF-8 bytes."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    base: bool


def _templates() -> list[Template]:
    return [Template(label, tuple(text.encode().split()), base) for items, base in (
        (((v, k) for k, v in PHRASES.items()), True), (TEMPLATES.items(), False)) for label, text in items]


def document_frequencies(df: DataFrame, text: str = "text") -> tuple[int, dict[bytes, int]]:
    """How many rows there are, and in how many of them each word of a template stands.

    The result has one entry for each template word, however large the table is.
    """
    known = frozenset(w for t in _templates() for w in t.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found[b""] += len(batch)
            for value in batch.column(0).to_pylist():
                found.update(known.intersection(words_of(value)))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()),
                                          pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = df.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"].encode(): r["n"] for r in rows}
    return counts.pop(b"", 0), counts


class PositionalIndex:
    """Postings (template, place) of the rarest words of each template."""

    def __init__(self, rows: int, frequency: Mapping[bytes, int]):
        self.idf = lambda w: math.log((1 + rows) / (1 + frequency.get(w, 0)))
        self.templates = _templates()
        self.weights = [sum(map(self.idf, t.words)) or 1.0 for t in self.templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.needed: list[int] = []
        self.mandatory: list[list[tuple[int, int]]] = []
        for number, template in enumerate(self.templates):
            size = len(template.words)
            idf = [self.idf(w) for w in template.words]
            order = sorted(range(size), key=lambda i: (-idf[i], i))[:1 if template.base else RARE]
            for i in order:
                self.postings.setdefault(template.words[i], []).append((number, i))
            self.needed.append(min(AGREE, len(order)))
            if template.base or size < 2 * MANDATORY:
                self.mandatory.append([(0, size)])
                continue
            # The phrase with the rarest words, and the best one that shares no word with it.
            phrases = sorted(range(size - MANDATORY + 1), key=lambda i: (-sum(idf[i:i + MANDATORY]), i))
            second = [i for i in phrases if abs(i - phrases[0]) >= MANDATORY][:1]
            self.mandatory.append([(i, i + MANDATORY) for i in phrases[:1] + second])

    def find(self, words: list[bytes]) -> dict[tuple[int, int], float]:
        """(template, start) of each confirmed place, with the IDF-weighted share of agreeing words."""
        rare = self.postings.keys() & words
        starts = Counter((number, at - place) for at, w in enumerate(words) if w in rare
                         for number, place in self.postings[w]) if rare else {}
        found = {}
        for (number, start), agreeing in starts.items():
            expected = self.templates[number].words
            if agreeing >= self.needed[number] and any(
                    start + a >= 0 and tuple(words[start + a:start + b]) == expected[a:b] for a, b in self.mandatory[number]):
                same = sum(self.idf(w) for i, w in enumerate(expected)
                           if 0 <= start + i < len(words) and words[start + i] == w)
                found[number, start] = min(1.0, same / self.weights[number])
        return found


SCHEMA = [("n_words", T.LongType()), ("n_base", T.LongType()), ("first_word", T.LongType()),
          ("last_word", T.LongType()), ("base_labels", T.StringType()), ("labels", T.StringType()),
          ("score", T.DoubleType())]


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named or quoted in each text.

    ``n_base`` counts the places of the phrases in ``PHRASES``, ``first_word``
    and ``last_word`` are the first and last of their starts. ``labels`` adds
    the templates found; ``score`` is the best agreement with any of them. A null
    text counts as empty: no words, no labels (empty strings), score 0.
    """
    index_of = document_frequencies(df, text)
    schema = T.StructType([df.schema[key], *(T.StructField(n, t) for n, t in SCHEMA)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PositionalIndex(*index_of)
        for batch in batches:
            out = []
            for value in batch.column(1).to_pylist():
                words = words_of(value)
                found = index.find(words)
                base = [start for number, start in found if index.templates[number].base]
                named = {index.templates[number].label for number, _ in found if index.templates[number].base}
                labels = named | {index.templates[number].label for number, _ in found}
                out.append((len(words), len(base), min(base, default=None), max(base, default=None),
                            ",".join(sorted(named)), ",".join(sorted(labels)), max(found.values(), default=0.0)))
            columns = zip(*out) if out else [[]] * len(SCHEMA)
            kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
