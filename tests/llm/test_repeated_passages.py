"""Repeated passages against a plain search of all strings. All texts are made up for the tests."""

import random

import pytest

from cosmoslab.llm import repeated_passages


def _by_force(docs: dict[int, str | None]) -> dict[int, bytes]:
    """What stays of each text, by a table of all strings of 100 bytes."""
    seen, gone = set(), {}
    for key in sorted(docs):
        data = (docs[key] or "").encode()
        gone[key] = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[key][i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
    return {k: bytes(b for b, g in zip((docs[k] or "").encode(), gone[k]) if not g) for k in docs}


def _texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcd é漢\n") for _ in range(n))
    passages = [text(n) for n in (70, 99, 100, 101, 130, 250, 900)]
    docs = {i: text(rng.randint(0, 150)) + rng.choice(passages) + text(rng.randint(0, 80)) + rng.choice(passages) for i in range(120)}
    copies = {200 + i: docs[i] for i in range(0, 60, 3)} | {300 + i: docs[i][:100] + "x" + docs[i][101:] for i in range(0, 60, 4)}
    odd = {-5: None, -4: "", -3: "a" * 1000, -2: "ab" * 600, 400: "a" * 99, 401: "a" * 100, 402: "x" + "a" * 300, 403: "ba" * 80}
    return docs | copies | odd


@pytest.mark.parametrize("many", [100_000, 2])
def test_what_stays_equals_a_plain_search(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    docs = _texts(many)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    found = repeated_passages.without_repeated_passages(rows).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _by_force(docs)
    assert all(r.n_removed == r.n_bytes - len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_texts_longer_than_a_block(monkeypatch, spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh ") for _ in range(repeated_passages.BLOCK + 5000))
    docs = {1: long, 2: long[3000:-2000], 3: "z" + long}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeated_passages(rows).collect()}
    assert found == {1: long.encode(), 2: b"", 3: b"z"}


def test_repeated_ids_null_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text, 1), (7, text, 2), (7, text, 3)], "doc_id long, text string, places int")
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, len(text)), (7, 0), (7, 0)]
    assert repeated_passages.without_repeated_passages(docs.limit(0)).collect() == []
