"""Benchmark passages: every window against every place, by brute force."""

from __future__ import annotations

import hashlib
import random
import re

from stayflow.llm.decontaminate import find_contamination

SCHEMA = "doc_id long, text string, item_id string, key string"
ITEMS = "item_id long, text string, doc_id string, short int"


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_hand(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item_id)
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        named = ",".join(sorted(str(x) for x in found if x is not None))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(named.encode()).hexdigest(), bool(hit)))
    return out


def check(spark, docs, items):
    got = find_contamination(spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA),
                             spark.createDataFrame([(*i, "clash", 1) for i in items], ITEMS))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(by_hand(docs, items), key=key)


def test_windows_match_brute_force(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["Ab", "b", "c'd", "é", "ß9"]) + rng.choice(["", ",", "\n"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 6, 9, 10, 11, 30]) + 5)) for i in range(40)]
    items += [(100, "only four words here"), (101, "one"), (102, None), (103, "!!"), (100, "only four words here"), (None, "no id at all")]
    docs = [(i, say(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "").upper()) for i in range(80)]
    docs += [(200, None), (201, ""), (202, "x only, FOUR words? here one"), (7, "no id at all"), (None, "one " * 20000), (203, "clean text")]
    check(spark, docs, items)


def test_stored_documents(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    check(spark, docs, items)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])
