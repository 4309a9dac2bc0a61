"""Corpus operators against brute force, exact round trips and held-out labels. All texts are made up for the tests."""

import glob
import io
import os
import random
import re
import struct
import tempfile
import time
import zipfile

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cosmoslab.llm import (archives, byte_bpe, common, components, decontamination, language_id, licenses, line_cleaning,
                           line_dedup, near_duplicates, personal_data, sharding)

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " \n\t ", "x", "it's  he'll\n\n 'twas ''s 12٣ é漢🙂\0", "a" * 5000, "word " * 20000, "same", "same"]


def prose(seed: int, words: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, very long ones, repeats, and columns named like the operators' own."""
    rows = [(i, t, None, 1.5, "x") for i, t in enumerate(ODD)] + [(8, "same", None, 1.5, "x"), (None, "no id", "en", 0.0, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, node string")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def test_tokens_equal_tiktoken_and_decode_exactly(spark, odd):
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.vocabulary(RANKS).ranks, special_tokens={})
    rng = random.Random(4)
    mixed = ["".join(rng.choice("ab s't're'll  \n\té1٣!?漢") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(mixed, 100)), "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect():
        assert r.token_ids == reference.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_long_and_short_pieces_merge_alike():
    words = byte_bpe.vocabulary(RANKS)
    pieces = [w.encode() for w in prose(1, 300)] + ["übergrößenträger".encode(), b"aaaaaaaaaaa"]
    pieces = [p for p in pieces if p not in words.ranks]
    assert words.merge_all(pieces) == [struct.pack(f"<{len(x)}i", *x) for x in map(words.merge, pieces)]


def _components_by_force(docs: dict[int, str]) -> dict[int, int]:
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets, of = {i: shingles(t) for i, t in docs.items()}, {i: i for i in docs}
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(of[a] != of[b] for a, b in links):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 6)  # so that nodes branch
    docs = {}
    for group in range(8):
        base = prose(group)
        for copy in range(5):
            words = list(base)
            for k in range(copy):
                words[(17 * k + copy) % 120] = f"new{group}{copy}{k}"
            docs[group * 10 + copy] = " ".join(words)
    docs |= {90: "a b", 91: "A  b", 92: "", 93: " ", 94: docs[0]}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == _components_by_force(docs)


def _two_groups(seed: int) -> list[str]:
    """Two groups of seven near copies; of all pairs between them, only that of their first texts is similar enough."""
    base, out = prose(seed, 400), []
    places = iter(random.Random(seed).sample(range(5, 395, 5), 78))  # no shingle holds two of them
    common = [next(places) for _ in range(3)]
    for side in range(2):
        for copy in range(7):
            words = list(base)
            for place in common * side + [next(places) for _ in range(5 if copy else 4)]:
                words[place] = f"other{place}"
            out.append(" ".join(words))
    return out


def test_one_link_joins_two_groups_of_near_copies(spark):
    docs = [(100 * seed + i, text) for seed in range(1, 16) for i, text in enumerate(_two_groups(seed))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 100 * 100 for i, _ in docs}


def test_copies_of_all_degrees_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 80)
    base, rng, docs = prose(3, 200), random.Random(3), {}
    for i in range(240):
        words = list(base)
        for place in rng.sample(range(200), rng.randint(1, 12)):
            words[place] = f"other{i}"
        docs[i] = " ".join(words)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).collect()
    assert {r.doc_id: r.component_id for r in found} == _components_by_force(docs)


def test_nodes_of_a_partition_without_rows():
    for step in (near_duplicates._best_links, near_duplicates._still_apart, near_duplicates._true_links):
        assert sum(len(b) for b in step(iter([]))) == 0


def test_pairs_of_crowded_nodes_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 1)  # so that all nodes are crowded
    docs = []
    for pair in range(150):
        words = prose(1000 + pair, 400)
        changed = [f"other{k}" if k % 36 == 20 else w for k, w in enumerate(words)]  # 11 words: a similarity of 0.756
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_pairs_in_separate_parts_of_a_node_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 2)  # so that nodes are cut into many parts
    docs = {}
    for i in range(100):  # a filled-in form, with a similarity of 0.70; 0.78 for the two that share two more words
        words = prose(5, 204)
        for k in range(7):
            words[10 + 25 * k] = f"pair{i // 2}place{k}" if k < 2 else f"own{i}place{k}"
        docs[i] = " ".join(words)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == _components_by_force(docs) == {i: i // 2 * 2 for i in docs}


def test_sets_that_share_one_crowded_node_meet_elsewhere(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 2)
    size = near_duplicates.TREES * near_duplicates.DEPTH
    rows = [(bytes([i]), 1, [7] + [100 * (i + 1) + k for k in range(1, size)], bytes([max(i, 1)]) * 64) for i in range(3)]
    sets = spark.createDataFrame(rows, "set_key binary, weight int, nodes array<long>, sketch binary")
    nodes = {}
    for r in near_duplicates.node_members(sets).collect():
        nodes.setdefault((r.node, r.part), set()).add(bytes(r.set_key))
    assert {b"\0", b"\1"} in nodes.values()


def test_unlike_sets_of_a_crowded_node_share_no_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 2)
    size = near_duplicates.TREES * near_duplicates.DEPTH
    least = np.random.default_rng(1).integers(0, 2**32, (400, near_duplicates.HASHES), dtype=np.uint32)
    rows = [(i.to_bytes(2, "big"), 1, [7] + [100 * (i + 1) + k for k in range(1, size)], sketch.tobytes())
            for i, sketch in enumerate(near_duplicates._sketches(least))]
    sets = spark.createDataFrame(rows, "set_key binary, weight int, nodes array<long>, sketch binary")
    assert near_duplicates.node_members(sets).count() == 0


def test_storing_a_table_frees_its_shuffle_files(spark):
    local = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())

    def files() -> set[str]:
        return set(glob.glob(f"{os.environ.get('SPARK_LOCAL_DIRS', local)}/**/shuffle_*.data", recursive=True))

    before = files()
    table = common.stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 10  # Spark removes them in the background
    while files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert files() <= before and len(table.collect()) == 1000


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(3, 3), (50, 51), (51, 50)], "u long, v long")
    assert {r.node: r.root for r in components.components(edges).collect()} == {
        **dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_shards_hold_every_row_once(spark):
    rows = spark.range(1000).select("id", F.lit(10).alias("size"))
    out = sharding.shuffled_shards(rows, 7, ["id"], "size", seed=3)
    first, second = ({r.id: (r["shard"], r.slot) for r in df.collect()} for df in (out, out.repartition(3)))
    assert first == second and sorted(first) == list(range(1000))
    for shard in range(7):
        slots = sorted(slot for s, slot in first.values() if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (142, 143)
    assert [first[i][0] for i in range(50)] != sorted(first[i][0] for i in range(50))


def test_line_measures_equal_brute_force(spark, odd):
    texts = {i: t for i, t in enumerate([*ODD, "a b c a b c a b c\n\nx y.\nx y.\n \n#1 |", "one two three. " * 30,
                                         "\n".join(" ".join(prose(k, 15)) + "." for k in range(6)),
                                         "\n".join(" | ".join(prose(k, 15)) for k in range(6))])}
    for r in line_cleaning.clean_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        counts = {x: 0 for x in windows}
        for x in windows:
            counts[x] += 1
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert r.kept == (r.doc_id == len(ODD) + 2)


def test_passages_are_found_with_replaced_words(spark):
    items = {i: prose(100 + i, 20) for i in range(5)}
    docs = {}
    for i, words in items.items():
        changed = [f"other{k}" if k in (6, 14) else w for k, w in enumerate(words)]
        docs[i] = " ".join([*prose(i, 30), *words, *prose(i + 50, 30)])
        docs[10 + i] = " ".join([*prose(i + 20, 40), *changed]).upper() + "!"
        docs[20 + i] = " ".join(prose(i + 200, 80) + words[:6])
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame([*docs.items(), (77, None), (78, "")], "doc_id long, text string"),
        spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (8, None), (9, "short")],
                              "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted((d + i, i) for d in (0, 10) for i in items)


def test_a_long_run_of_a_longer_passage_is_found(spark):
    item = prose(300, 59)
    docs = [(n, " ".join([*prose(301, 30), *item[20:20 + n], *prose(302, 30)])) for n in (12, 13, 35)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted((r.doc_id, r.matched_words) for r in found.collect()) == [(13, 13), (35, 35)]


def test_languages_of_held_out_texts(spark):
    alphabet = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "йцукенгш"}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choice(alphabet[x]) for _ in range(5)) for _ in range(30)), x)
            for i in range(40) for x in alphabet]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = language_id.prototypes(docs.filter("doc_id < 30"))
    test = docs.filter("doc_id >= 30").select("lang", "text")
    assert language_id.identify(test, languages).filter("lang = lang_pred").count() == test.count()
    blank = language_id.identify(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), languages)
    assert {(r.lang_pred, r.score) for r in blank.collect()} == {("und", 0.0)}


def test_pages_survive_the_archive(spark, tmp_path):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 100000, 6: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    packages = archives.write_packages(pages, str(tmp_path)).persist()
    found = {r.page_id: r for r in archives.read_packages(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    for i, r in found.items():
        payload = (html[i] or "").encode()
        assert r.payload_bytes == len(payload) and (r.record_type == "revisit" or bytes(r.payload) == payload)


def test_members_of_a_64_bit_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"0123456789abcdef")
        package.writestr("second", b"xyz" * 10)
        package.writestr(zipfile.ZipInfo("packed"), b"packed", zipfile.ZIP_DEFLATED)
    assert b"PK\6\6" in out.getvalue()
    found = archives.stored_members(out, len(out.getvalue()))
    assert {k: out.getvalue()[a:a + n] for k, (a, n) in found.items()} == {"first": b"0123456789abcdef", "second": b"xyz" * 10}


def test_license_phrases_equal_brute_force(spark):
    texts = ["MIT License and the mit-license, GNU General Public License; CC BY 4.0", "mitlicense", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files",
             "x " * 3000 + "Apache License", "cc by cc by"]
    for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = {(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()}
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))
        assert ("mit" in r.labels) == (r.doc_id in (0, 4))


def test_personal_data_equals_the_patterns(spark):
    # Invented addresses and numbers.
    texts = ["a.b@c.de, x@y z@@q.com @a.b m@n.o@p.q", "1.2.3.4.5 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111 and 4111111111111112",
             "+1 (555) 010-9999 +12", None, "", "Call phone 020 7946 0018 or ssn 123-45-6789", "é 5500-0000-0000-0004 a@b.c"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.learn(docs)).collect()}
    for i, text in enumerate(texts):
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, text or "")
                        if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [(s.start, s.end) for s in rows[i].certain if s.kind == kind] == expected
        assert set(rows[i].certain) <= set(rows[i].spans)
    assert [s.kind for i in (2, 3, 7) for s in rows[i].certain] == ["card", "phone", "card", "email"]
    assert {s.kind for s in rows[6].spans} == {"local_phone", "national_id"}


def test_likely_personal_data_is_added(spark):
    # Invented names, numbers and keys.
    texts = {0: "Please call 212-555-0123 soon", 1: "my name is Ada Byrne", 2: "I met Maria Lopez there", 3: "Dr. Who came",
             4: 'API_KEY = "9f3aB27cD0e1f4465aa0b9c2"', 5: "mail a@b.example or c@d.example", 6: "see page 2020-2021, order 1234 5678"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: {(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans}
             for r in personal_data.find_personal_data(docs, personal_data.learn(docs)).collect()}
    assert found[0] == {("local_phone", "212-555-0123")} and found[1] == {("person", "Ada Byrne")}
    assert found[2] == {("person", "Maria Lopez")} and found[3] == {("person", "Dr. Who")}
    assert found[4] == {("secret", "9f3aB27cD0e1f4465aa0b9c2")} and len(found[5]) == 2 and not found[6]


def test_long_runs_of_digits_and_marks_take_no_time(spark):
    docs = spark.createDataFrame([(0, "1" * 1_000_000), (1, "#" * 1_000_000 + "a"), (2, "a" * 1_000_000 + "1")], "doc_id int, text string")
    start = time.monotonic()
    assert personal_data.find_personal_data(docs, personal_data.learn(docs)).filter("size(certain) = 0").count() == 3
    assert line_cleaning.clean_lines(docs).filter("base_failed").count() == 3
    assert time.monotonic() - start < 30


def test_license_texts_with_a_changed_word(spark):
    for label in ("mit", "bsd", "isc", "gpl", "unlicense"):
        words = licenses.TEMPLATES[label].split()
        texts = ["so " + " ".join(w if k != i else "other" for k, w in enumerate(words)) + " end" for i in range(len(words))]
        found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
        assert all(label in r.labels.split(",") for r in found)


def test_long_lines_may_differ_in_one_place(spark):
    words = prose(12, 40)
    changed = [" ".join([*words[:i], "elsewhere", *words[i + 1:]]) for i in (0, 7, 20, 39)]
    halves = " ".join([*words[:20], *prose(13, 20)])
    docs = [(0, " ".join(words)), *enumerate(changed, 1), (8, halves), (9, " ".join(reversed(words)))]
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4}


def test_lines_within_two_edits_are_repeated(spark):
    line = " ".join(prose(9, 12))
    changed = [line[:5] + "#" + line[6:], line[1:], line + "zz", line[:20] + line[22:], "#" + line[1:-1] + "#",
               line[:8] + "%" + line[9:30] + "%" + line[31:40] + "%" + line[41:]]
    docs = spark.createDataFrame([(0, f"{line}\nown\n\n"), *((i + 1, f"{x}\nrest {i}") for i, x in enumerate(changed)),
                                  (20, "own\nown"), (21, None), (22, "")], "doc_id long, text string")
    found = {r.doc_id: r.repeated for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {**{i: [0] for i in range(1, 6)}, 20: [0, 1]}
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert texts[0] == f"{line}\nown\n\n" and texts[1] == "rest 0" and texts[20] == "own\nown" and texts[21] is None


def test_odd_rows_and_tables_without_rows(spark, odd, none, tmp_path):
    benchmark = spark.createDataFrame([(1, "word " * 12)], "item_id long, text string")
    for docs in (odd, none):
        n = docs.count()
        languages = language_id.prototypes(docs)
        assert language_id.identify(docs, languages).count() == n
        assert byte_bpe.encode(docs, RANKS).count() == n
        assert near_duplicates.near_duplicates(docs).count() == n
        assert sharding.shuffled_shards(docs.withColumn("size", F.length("text")), 3, ["doc_id", "text"], "size").count() == n
        assert line_cleaning.clean_lines(docs).count() == n
        assert {r.doc_id for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == ({6} if n else set())
        assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
        assert licenses.scan_licenses(docs).count() == n
        assert personal_data.find_personal_data(docs, personal_data.learn(docs)).count() == n
        assert line_dedup.without_repeated_lines(docs).columns == docs.columns
        assert line_dedup.without_repeated_lines(docs).count() == n
        pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
        assert archives.read_packages(archives.write_packages(pages, str(tmp_path)).persist()).count() == n
