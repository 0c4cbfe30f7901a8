"""Near-duplicates, benchmark search and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

import corpus_pipeline
from stratus.llm import simhash
from stratus.llm.bit_tries import first_linked
from stratus.llm.components import connected_components
from stratus.llm.decontamination import contaminated, drop_contaminated
from stratus.llm.near_duplicates import band_permutations, drop_near_duplicates, near_duplicates


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()


def components(sets: dict) -> dict:
    """The smallest id that each one reaches, comparing all with all."""
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    bases = [[f"w{rng.randrange(900)}" for _ in range(rng.randint(3, 120))] for _ in range(12)]
    docs = []
    for i in range(150):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            text[rng.randrange(len(text))] = f"w{rng.randrange(900)}"
        docs.append((i * 7 - 300, " ".join(text)))
    got = near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    sets = {i: shingles(t) for i, t in docs}
    assert {r["doc_id"]: r["component_id"] for r in got} == components(sets)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_threshold_decides_which_copies_go(spark):
    # Two changed words touch ten of 100 shingles: 90 of 110 are shared.
    base = [f"w{k}" for k in range(104)]
    near = [*base[:20], "x", *base[21:50], "y", *base[51:]]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], "doc_id long, text string")
    assert drop_near_duplicates(spark, docs, 85).count() == 2
    assert [r["doc_id"] for r in drop_near_duplicates(spark, docs, 80).collect()] == [1]
    assert [band_permutations(p) for p in (85, 80)] == [4, 3]
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_odd_documents(spark, odd_docs, no_docs):
    got = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(spark, odd_docs).collect()]
    assert len(got) == 14
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (5, 5, True), (6, 5, False), (7, 7, True), (8, 8, True), (9, 9, True), (None, None, True)} <= set(got)
    kept = drop_near_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 9
    assert sorted(r["doc_id"] for r in kept.collect()) == [-5, 1, 4, 5, 7, 8, 9, 10, 11]
    assert near_duplicates(spark, no_docs).count() == 0


def test_links_form_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}
    assert {r["node"]: r["component"] for r in got} == expected and len(got) == len(expected)


def test_benchmark_items_are_found_in_long_documents(spark, odd_docs, no_docs):
    long = odd_docs.where("doc_id = 10").first()["text"].split()
    items = [
        (1, " ".join(long[30_000:30_040])), (2, " ".join(long[-9:]).upper()), (3, " ".join(long[7:12])),
        (4, " ".join([*long[100:150], "and", "more"])), (5, " ".join([*long[200:220], *map(str, range(30))])),
        (6, "one two three"), (7, None), (8, ""),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contaminated(spark, odd_docs, benchmark).collect()}
    assert got == {(10, 1), (10, 2), (10, 3), (10, 4), (5, 6), (6, 6)}
    assert drop_contaminated(spark, odd_docs, benchmark).count() == 11
    assert contaminated(spark, no_docs, benchmark).count() == 0
    assert contaminated(spark, odd_docs, benchmark.limit(0)).count() == 0


def test_benchmark_search_matches_brute_force(spark):
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([0, 3, 40, 900]))] for _ in range(60)]
    items = []
    for _ in range(300):
        text, n = rng.choice(texts), rng.choice([1, 2, 3, 4, 5, 6, 12, 40, 130])
        start = rng.randrange(len(text) + 1)
        item = text[start : start + n]
        for _ in range(rng.choice([0, 0, 1, 2])):
            item.insert(rng.randrange(len(item) + 1), "new")
        items.append(item)

    def share(text, item):
        width = min(5, len(item))
        runs, wanted = ({tuple(t[k : k + width]) for k in range(len(t) - width + 1)} for t in (text, item))
        return len(runs & wanted) / len(wanted)

    expected = {(i, k): s for i, t in enumerate(texts) for k, item in enumerate(items) if item and (s := share(t, item)) >= 0.8}
    docs, benchmark = ([(k, " ".join(t)) for k, t in enumerate(rows)] for rows in (texts, items))
    found = contaminated(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and {(i, k): s for i, k, s in rows} == expected
    assert {1, 4, 5} <= {len(items[k]) for _, k in expected} and min(expected.values()) < 1


def reached(prints: np.ndarray, most: int) -> list[int]:
    """The first place that each fingerprint reaches, comparing all with all."""
    near, root = np.bitwise_count(prints[:, None] ^ prints) <= most, np.arange(len(prints))
    while (root != (new := np.where(near, root, len(prints)).min(1))).any():
        root = new
    return root.tolist()


def test_tries_link_what_brute_force_links():
    rng = np.random.default_rng(2)
    for trial in range(12):
        # Dense groups that differ in few places of the bit string, and single fingerprints.
        bits = np.uint64(1) << rng.integers(0, 12 if trial % 2 else 64, (6, 90)).astype(np.uint64)
        prints = np.unique(np.r_[rng.integers(0, 1 << 63, 5, np.uint64)[rng.integers(0, 5, 90)] ^ np.bitwise_xor.reduce(bits), rng.integers(0, 1 << 63, 40, np.uint64)])
        for most in (0, 1, 4):
            known, roots = first_linked(np.zeros(len(prints), int), prints, most)
            assert (known == prints).all() and roots.tolist() == reached(prints, most)


def fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[k : k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_groups(spark, docs):
    rows = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    prints = np.array(sorted({p for _, p in rows}), np.uint64)
    group = dict(zip(prints.tolist(), reached(prints, 4)))
    first = {g: min((i for i, p in rows if i is not None and group[p] == g), default=None) for g in group.values()}
    got = [(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(spark, docs).collect()]
    assert sorted(got, key=str) == sorted(((i, p, first[group[p]]) for i, p in rows), key=str)


def test_fingerprint_groups_match_brute_force(spark, odd_docs, no_docs):
    check_groups(spark, odd_docs)
    assert simhash.simhash_groups(spark, no_docs).count() == 0
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    near = [" ".join([*base[: (at := rng.randrange(300))], f"x{k}", *base[at + 1 :]]) for k in range(150)]
    check_groups(spark, spark.createDataFrame([*enumerate(near + [f"w{k} only" for k in range(60)] + ["", None] * 150)], "doc_id long, text string"))


def test_large_buckets_are_divided_without_loss(spark, monkeypatch):
    # All fingerprints agree in the first part of their bits, so that its bucket is full.
    rng, part = np.random.default_rng(4), np.uint64(simhash.divided(0)[0])
    apart = rng.integers(0, 1 << 63, 400, np.uint64) & ~part
    prints = np.unique(np.r_[apart, apart[:60] ^ np.uint64(0b110110)])
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 100)
    found = simhash.fingerprint_components(spark, spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print long"))
    signed, roots = np.sort(prints.view(np.int64)), reached(np.sort(prints.view(np.int64)).view(np.uint64), 4)
    groups = {int(p): int(signed[r]) for p, r in zip(signed, roots) if roots.count(r) > 1}
    assert {r["print"]: r["component"] for r in found.collect()} == groups and len(groups) >= 120
