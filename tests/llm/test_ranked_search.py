"""Ranked documents against scores of every document, computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from stayflow.llm import ranked_search
from stayflow.llm.ranked_search import search_documents

DOCS = "doc_id long, text string, item_id string, score int"
ITEMS = "item_id long, text string, doc_id string, n int"


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def by_hand(docs, items, most=20):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    carriers = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 100 - 25 + (25 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * carriers[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:most])]
    return out


def same(spark, docs, items, **options):
    got = search_documents(spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS).repartition(3),
                           spark.createDataFrame([(*i, "clash", 1) for i in items], ITEMS), **options)
    def key(row):
        return tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(by_hand(docs, items), key=key)


def small_tables():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([3, 30, 300])))) for i in range(600)]
    items = [(i, " ".join(rng.choices(words, weights, k=25))) for i in range(30)]
    docs += [(1000 + i, items[0][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, ".,-\n"), (2003, "Ähre ÄHRE w1_W1"), (None, items[0][1]), (5, items[1][1]), (5, items[1][1]),
             (2004, f"{items[2][1]} " * 3000)]
    items += [(50, None), (51, " . "), (52, "unheard"), (53, "ÄHRE"), (0, items[0][1]), (0, "w2 w3"), (None, "w4 w4 w5")]
    return docs, items


def test_small_tables(spark, monkeypatch):
    docs, items = small_tables()
    same(spark, docs, items)
    # Many blocks of searches, and several buckets a batch.
    monkeypatch.setattr(ranked_search, "CELLS", 4000)
    same(spark, docs, items, block_bytes=1500)


def test_stored_tables(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark"))
    got = search_documents(docs, items).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()]))


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search_documents(no_docs, spark.createDataFrame([(1, "a", "", 0)], ITEMS)).count() == 0
    assert search_documents(spark.createDataFrame([(1, "a", "", 0)], DOCS), no_items).count() == 0
