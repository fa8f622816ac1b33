"""SimHash fingerprints and groups against brute force over small rows."""

import random

import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import fingerprint, fingerprint_groups, near_duplicates, one_per_group


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def unsigned(value):
    return value % (1 << 64)


def test_fingerprints_follow_the_definition_also_across_word_blocks(monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "one TWO", "é É a", "a b c", "a  b\nc\x0bd", " ".join(rng.choice("abcdefg") * 3 for _ in range(2000))]
    for text in texts:
        assert fingerprint(text and text.encode()) == plain_fingerprint(text)
    monkeypatch.setattr("quarry.llm.arrow_text.WORD_BLOCK_BYTES", 50)
    assert fingerprint(texts[-1].encode()) == plain_fingerprint(texts[-1])


def test_groups_of_close_fingerprints_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {0, 1, (1 << 64) - 1, centre}
    for _ in range(120):  # a dense ball and scattered pairs, to fill cells and to leave others alone
        prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
        other = rng.getrandbits(64)
        prints |= {other, other ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), other ^ (0b1111 << rng.randrange(60))}
    want = plain_groups({p - (1 << 64) if p >> 63 else p for p in prints} and prints, 3)
    classes = {}
    for p, root in want.items():
        classes.setdefault(root, set()).add(p)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    ids = {unsigned(f): i for i, f in rows}
    for limit in (4_000, 10):  # the smaller one splits the dense cells
        monkeypatch.setattr("quarry.llm.simhash.CELL_ROWS", limit)
        got = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, f long"), 3).collect()
        assert len(got) == len(prints)
        assert {unsigned(r.f): r.component_id for r in got} == {p: min(ids[q] for q in c) for c in classes.values() for p in c}


def test_components_of_paths_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 160)}, 201: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_documents_with_nulls_repeats_and_extra_columns(spark):
    text = " ".join(f"w{i % 40}x{i}" for i in range(400))
    rows = [(4, text, "a"), (2, text + " end", "b"), (9, "something else entirely here", "c"), (9, "something else entirely here", "c"),
            (7, None, "d"), (6, "", "e"), (None, "only a text without an id", "f"), (None, "only a text without an id", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f string")
    got = sorted((r.doc_id is None, r.doc_id, r.component_id, r.fingerprint == "0" * 16) for r in near_duplicates(docs).collect() if r.doc_id is not None)
    assert got == [(False, 2, 2, False), (False, 4, 2, False), (False, 6, 6, True), (False, 7, 6, True), (False, 9, 9, False), (False, 9, 9, False)]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "6", "9", "None"]
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == 0 and one_per_group(empty).count() == 0
