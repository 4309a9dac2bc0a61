"""The tree of shared beginnings against plain dictionaries. All conversations are made up for the tests."""

import hashlib
import random

from cosmoslab.llm import conversation_tree


def _by_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:d]), []).append(c)
        ends.setdefault(tuple(convs[c]), []).append(c)
    children = {n: sum(1 for m in members if m[:-1] == n and m) for n in members}
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
                 sum(not children[m] for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()))
    return out


def test_tree_equals_dictionaries(spark):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "é漢", "a longer text"]))
    convs = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(150)}
    convs |= {500 + i: [("user", f"first {i}"), ("user", "same")] for i in range(70)}  # more than 48 children
    convs |= {900: [("user", "x")] * 300, 901: [("user", "x")] * 299, 1000: convs[3], 1001: convs[3]}
    rows = [(c, t, role or None, text or None) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c in convs]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)
    found = conversation_tree.prefix_tree(df).collect()
    assert {tuple(r) for r in found} == _by_force(convs) and len(found) == len(set(found))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_tree.prefix_tree(none).collect() == []


def test_keys_are_found_in_all_layouts():
    rng = random.Random(2)
    keys = [bytes([rng.randrange(n), *rng.choices(range(3), k=k)]) for n in (10, 40, 256) for k in range(5) for _ in range(200)]
    root = conversation_tree.radix_tree(keys)
    ends, stack = {}, [(root, b"")]
    while stack:
        node, above = stack.pop()
        if node.ends:
            ends[above + node.shared] = node.ends
        stack += [(c, above + node.shared) for c in node.children if c is not None]
    assert ends == {k: [i for i, other in enumerate(keys) if other == k] for k in keys}
