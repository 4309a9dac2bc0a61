"""The audit of filters against plain sets and counts. All documents are made up for the tests."""

import random
import re
from itertools import permutations

from cosmoslab.llm import filter_audit


def _fails(text: str, earlier: set[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}
    return {f for f, failed in tests.items() if failed}


def _documents() -> list[tuple]:
    rng = random.Random(8)
    docs = []
    for i in range(300):
        n = rng.choice([0, 1, 198, 199, 200, 201, 260])
        words = [rng.choice(["é", "漢字", "a", "b c", "x" * 40]) if rng.random() < 0.3 else f"w{rng.randint(0, rng.choice([60, 4000]))}" for _ in range(n)]
        text = rng.choice([" ", "\n\t", "\x0b"]).join(words) + rng.choice(["", "", " ABCDEFGHIJKLMNOPQRSTUVWXYZ", " #", "|"])
        docs.append((i, rng.choice(["web", "", None]), text))
    return docs + [(300 + i, "web", docs[i][2]) for i in range(0, 200, 3)] + [(900, "null", None), (901, "null", "")]


def test_audit_equals_sets(spark):
    docs, earlier, failed = _documents(), set(), {}
    for key, part, text in sorted(docs, key=lambda d: d[0]):
        failed.setdefault(part or "", []).append((key, _fails(text or "", earlier)))
        earlier.add(text or "")
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 400, 2)] + [(7, None, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want = set()
    for part, rows in failed.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for _, fails in rows:
                if fails:
                    total[next(f for f in order if f in fails)] += 1
        for order in permutations("ABCDE"):
            for step, own in enumerate(order):
                before = set(order[:step])
                removed = [k for k, fails in rows if own in fails and not fails & before]
                want.add((part, "".join(order), step + 1, sum(not fails & (before | {own}) for _, fails in rows), len(removed),
                          sum(own in fails and bool(fails & before) for _, fails in rows), sum(fails == {own} for _, fails in rows),
                          len(good & set(removed)), len(toxic & set(removed)), total[own]))
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    found = filter_audit.filter_interactions(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "mix", lambda x: x * 0)
    data, offsets = filter_audit.text_bytes(filter_audit.pa.array(["a b a", None, "b bb c", "b"]))
    counts = filter_audit.byte_counts(data, offsets)
    assert counts["words"].tolist() == [3, 0, 3, 1] and counts["distinct"].tolist() == [2, 0, 3, 1]


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs.limit(0), labels).collect() == []
    assert len(filter_audit.filter_interactions(docs, labels).collect()) == 600
