"""Personal data spans by weak supervision.

Patterns propose spans. Labelers then vote on each one, or abstain: the pattern
that matched, lists of words and prefixes, and the words before the span.
Expectation-maximisation estimates from the agreement of all votes in the corpus
how reliable each labeler is, without labels by hand. The resulting
probabilities train the final classifier of spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoslab.llm.common import read_table

# Kinds that are certain by their form, in the order in which equal starts are listed.
CERTAIN = ("email", "ip", "card", "phone")
# Kinds that the classifier decides on.
UNCERTAIN = ("local_phone", "national_id", "account", "secret", "person")
KINDS = CERTAIN + UNCERTAIN

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")  # from the start of a run of digits only
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr)"
# Frequent first names.
_FIRST = ("James|John|Robert|Michael|David|William|Mary|Patricia|Jennifer|Linda|Elizabeth|Sarah|Hans|Peter|Klaus|Jürgen|Ursula|Sabine|"
          "Jean|Pierre|Michel|Marie|Nathalie|Isabelle|José|Juan|Carlos|Antonio|María|Carmen|Ana|Lucía|Anna|Maria|Thomas|Daniel")

_CANDIDATES = {
    "local_phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[2-9][0-9]{2}[ .-](?=[0-9]{3}[ .-]))[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9-])"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![\w+/=-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+(?![\w=])"),
    "person": re.compile(rf"\b(?:{_TITLE}\.? |(?:{_FIRST}) |(?<=name is )|(?<=Dear )|(?<=igned, ))[A-ZÀ-Þ][^\W\d_]+(?: [A-ZÀ-Þ][^\W\d_]+)?"),
}
_MAYBE_PERSON = re.compile(rf"{_TITLE}\.? [A-ZÀ-Þ]|\b(?:{_FIRST}) [A-ZÀ-Þ]|name is |Dear |igned, ")

# Words before a span that speak for personal data, and words that speak against it.
_FOR = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|contact|ssn|social security|token|secret|password|api[ _]?key|iban|account|name is|dear|signed|"
                  r"telefon|konto|téléphone|compte|teléfono|cuenta)\W*(?:\w+\W+)?$")
_AGAINST = re.compile(r"(?i)\b(?:isbn|issn|order|invoice|version|serial|part no|figure|page|pages|chapter)\W*(?:\w+\W+)?$")
_COUNTRIES = frozenset("AD AE AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL "
                       "PT RO SE SI SK SM TR".split())  # that issue IBANs
_NAMED = re.compile(rf"(?:{_TITLE}\.? )?(?:{_FIRST})\b")
_TITLED = re.compile(rf"{_TITLE}\b")
_SECRETS = ("ghp_", "sk-", "AKIA", "xox", "eyJ")  # how tokens of well-known services begin


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of spans whose form alone decides, leftmost and apart within each kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return sorted(found)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _checksum(kind: str, span: str) -> int:
    """Form: an IBAN's check digits, number ranges that are never given out, characters as random as a key's."""
    if kind in CERTAIN:
        return 1
    if kind == "secret":
        return 1 if len(set(span)) >= 10 else -1
    if kind == "account":
        s = span.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1 else -1
    if kind == "national_id":
        return -1 if span[:3] in ("000", "666") or span[0] == "9" or span[4:6] == "00" or span[7:] == "0000" else 1
    return 0


def _gazetteer(kind: str, span: str) -> int:
    if kind == "account":
        return 1 if span[:2] in _COUNTRIES else -1
    if kind == "secret":
        return 1 if span.startswith(_SECRETS) else 0
    return 1 if kind == "person" and _NAMED.match(span) else 0


def _context(kind: str, before: str) -> int:
    return -1 if _AGAINST.search(before) else 1 if _FOR.search(before) else 0


def _shape(kind: str, span: str) -> int:
    """Form: separators as people write them; digits all alike speak against."""
    digits = [c for c in span if c.isdigit()]
    if digits and len(set(digits)) <= 2:
        return -1
    if kind == "person":
        return 1 if _TITLED.match(span) or " " in span else 0
    if kind == "secret":
        return 1 if len(digits) * 5 >= len(span) else -1
    return 1 if "(" in span or "-" in span or " " in span or "." in span else 0


def _votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    span = text[start:end]
    return _checksum(kind, span), _gazetteer(kind, span), _context(kind, text[max(0, start - 40):start]), _shape(kind, span)


LABELERS = ("checksum", "gazetteer", "context", "shape")


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, tuple[int, ...]]]:
    """(kind, start, end, votes) of further spans, outside the certain ones; a vote is 1, 0 (abstains) or -1."""
    digits = _DIGIT.search(text)
    for kind, pattern in _CANDIDATES.items():
        if not (_MAYBE_PERSON.search(text) if kind == "person" else digits):
            continue
        ends = 0
        for m in pattern.finditer(text):
            while ends < len(taken) and taken[ends][2] <= m.start():
                ends += 1
            if not any(a < m.end() and m.start() < b for a, _, b in taken[ends:ends + len(CERTAIN)]):
                yield kind, m.start(), m.end(), _votes(text, kind, m.start(), m.end())


@dataclass(frozen=True)
class SpanModel:
    """Reliabilities of the labelers, and weights of the final classifier."""

    accuracy: np.ndarray
    weights: np.ndarray

    def probability(self, kind: str, votes: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-features([kind], [votes]) @ self.weights))[0])


def features(kinds: list[str], votes: list[tuple[int, ...]]) -> np.ndarray:
    """Votes for, votes against, the kind, and a constant."""
    votes = np.array(votes, dtype=float).reshape(len(kinds), len(LABELERS))
    kind = np.array([[k == u for u in KINDS] for k in kinds], dtype=float).reshape(len(kinds), len(KINDS))
    return np.concatenate([votes > 0, votes < 0, kind, np.ones((len(kinds), 1))], axis=1).astype(float)


def train(kinds: list[str], votes: list[tuple[int, ...]], counts: list[int]) -> SpanModel:
    """Fit the model to how often each pattern of votes occurs.

    Labelers start as right in four votes of five. That prior, worth ten votes
    each, also keeps the estimates apart from 0 and 1, and holds without rows.
    """
    v, n = np.array(votes, dtype=float).reshape(len(kinds), len(LABELERS)), np.array(counts, dtype=float)
    accuracy, prior = np.full(len(LABELERS), 0.8), 0.5
    truth = np.full(len(kinds), 0.5)
    for _ in range(50):
        odds = np.log(prior / (1 - prior)) + v @ np.log(accuracy / (1 - accuracy))
        truth = 1 / (1 + np.exp(-odds))
        right = (n[:, None] * np.where(v > 0, truth[:, None], np.where(v < 0, 1 - truth[:, None], 0))).sum(axis=0)
        accuracy = np.clip((right + 8) / ((n[:, None] * (v != 0)).sum(axis=0) + 10), 0.55, 0.99)
        prior = (n @ truth + 5) / (n.sum() + 10)
    x = features(kinds, votes)
    weights = np.zeros(x.shape[1])
    share = n / max(n.sum(), 1)
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2 * (x.T @ (share * (p - truth)) + 1e-4 * weights)
    return SpanModel(accuracy, weights)


def learn(df: DataFrame, text: str = "text") -> SpanModel:
    """Train on the votes of the whole table.

    The labelers also vote on the certain spans, which show how far each can be trusted.
    Spark counts the patterns of votes; there are at most 3^4 of each kind, so
    the driver gets a few hundred rows from a table of any size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in filter(None, batch.column(0).to_pylist()):
                sure = certain_spans(t)
                rows += [(CERTAIN[k], list(_votes(t, CERTAIN[k], a, b))) for a, k, b in sure]
                rows += [(kind, list(votes)) for kind, _, _, votes in candidates(t, sure)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int32()))],
                                             names=["kind", "votes"])

    rows = (df.select(text).mapInArrow(run, "kind string, votes array<int>").groupBy("kind", "votes").count()
            .orderBy("kind", "votes").collect())
    return train([r["kind"] for r in rows], [tuple(r["votes"]) for r in rows], [r["count"] for r in rows])


def find_personal_data(df: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, certain, spans) for each row: arrays of (kind, start, end) in code points, by start.

    ``certain`` holds e-mail and IP addresses, card and phone numbers; ``spans``
    adds what the classifier takes for personal data. Null and empty texts have
    empty arrays.
    """
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))
    schema = T.StructType([df.schema[key], T.StructField("certain", span), T.StructField("spans", span)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    order = {k: i for i, k in enumerate(KINDS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            certain, spans = [], []
            for value in batch.column(1).to_pylist():
                found = certain_spans(value or "")
                base = [{"kind": CERTAIN[k], "start": a, "end": b} for a, k, b in found]
                more = [{"kind": kind, "start": a, "end": b} for kind, a, b, votes in candidates(value or "", found)
                        if model.probability(kind, votes) >= 0.5]
                certain.append(base)
                spans.append(sorted(base + more, key=lambda s: (s["start"], order[s["kind"]])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(certain, arrow), pa.array(spans, arrow)],
                                             names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, learn(docs))
    counts = [F.size(F.filter("certain", _is(kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_written("certain"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
