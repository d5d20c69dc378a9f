"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from stayflow.llm import simhash
from stayflow.llm.components import connected_components
from stayflow.llm.simhash import close_pairs, keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, fp string, component_id int"


def print_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pieces = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def components_of(nodes, edges):
    label = {n: n for n in nodes}
    def find(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        label[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def check(spark, rows):
    prints = [print_of(t) for _, t in rows]
    distinct = sorted(set(prints))
    edges = [(a, b) for i, a in enumerate(distinct) for b in distinct[:i] if (a ^ b).bit_count() <= 2]
    group, least = components_of(distinct, edges), {}
    for (doc_id, _), p in zip(rows, prints):
        least[group[p]] = min((x for x in (least.get(group[p]), doc_id) if x is not None), default=None)
    want = [(doc_id, f"{p:016x}", least[group[p]]) for (doc_id, _), p in zip(rows, prints)]
    got = near_duplicates(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 2, 3, 30, 300]))]
        for _ in range(8):
            rows.append((1000 - len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
    check(spark, [*rows, (5, None), (6, ""), (7, " \n"), (None, None), (None, "Own text here"), (8, "OWN text here"), (8, "OWN text here"), (9, "x y " * 40000)])


def test_stored_documents(spark, odd):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()])


def test_large_groups_find_the_same_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 12, 700).astype(np.uint64) << np.uint64(50))
    rng.shuffle(prints)
    pairs = {(a, b) for a, b in zip(*close_pairs(prints, 2)) if a != b}
    monkeypatch.setattr(simhash, "PAIRWISE", 1)
    assert {*zip(*close_pairs(prints, 2))} == pairs and pairs


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, 1001 + i) for i in range(200)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges += [(7, 7), (3, 2)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components_of(nodes, edges)


def test_one_of_each_group_stays(spark):
    df = spark.createDataFrame([(3, "a b c d", "", 1), (1, "A B c d", "", 1), (1, "A B c d", "", 1), (2, "other words entirely here", "", 1)], SCHEMA)
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_groups_with_null_or_reused_ids_keep_one_each(spark):
    texts = ["one text about rivers and boats", "another about mountains in snow", "a third on bread and butter"]
    rows = [(i, t, "", 1) for i in (None, 7) for t in (f"{i} {x}" for x in texts)]
    kept = keep_one_of_each(spark.createDataFrame([*rows, *rows, (9, rows[0][1].upper(), "", 1)], SCHEMA)).collect()
    assert sorted(r.text for r in kept) == sorted([rows[0][1].upper(), *(r[1] for r in rows[1:])])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_keeping_one_of_each_with_clashing_columns_and_without_rows(spark):
    schema = "doc_id long, text string, kept_id long, kept_key string"
    rows = [(i, text, i, "clash") for i, text in enumerate(["a b c d e", "a b c d e", "quite another text than that", None, None])]
    docs = spark.createDataFrame(rows, schema)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert keep_one_of_each(docs.limit(0)).count() == 0
