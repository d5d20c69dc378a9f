"""Repeated passages against a plain-Python version that looks at every window."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from stayflow.llm.repeats import anchor_probes, remove_repeats

SCHEMA = "doc_id long, text string, found string, part int"


def by_hand(rows, size=20):
    first = {}
    order = lambda i: (i is None, i)
    for row, (doc_id, text) in enumerate(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            key, place = tuple(words[i:i + size]), (order(doc_id), row, i)
            first[key] = min(first.get(key, place), place)
    out, gone_at = [], {}
    for row, (doc_id, text) in enumerate(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < (order(doc_id), row, i):
                gone_at.setdefault(row, set()).update(range(i, i + size))
    for row, (doc_id, text) in enumerate(rows):
        words = (text or "").encode().split()
        kept = [w for i, w in enumerate(words) if i not in gone_at.get(row, ())]
        out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return out


def check(spark, rows):
    got = remove_repeats(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(by_hand(rows), key=key)


def test_passages_match_brute_force(spark):
    rng = random.Random(5)
    say = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passages = [say(n) for n in (19, 20, 21, 25, 29, 30, 44, 90)]
    rows = []
    for i in range(300):
        words = say(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(400 + i, " ".join(passages[-1])) for i in range(200)]
    rows += [(900, None), (901, ""), (902, " "), (903, "a b " * 30000), (904, "é\x0bß\x85x " * 25), (None, " ".join(passages[5])),
             (905, " ".join(passages[6])), (905, " ".join(passages[6]))]
    check(spark, rows)


def test_stored_documents(spark, odd):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"]).collect()])


def test_rows_with_null_or_reused_ids_are_documents_of_their_own(spark):
    passage = [f"p{i}" for i in range(30)]
    for doc_id in (None, 7):
        own = [[f"{name}{i}" for i in range(40)] for name in "abc"]
        texts = [" ".join(passage + own[0]), " ".join(passage + own[1]), " ".join(own[2][:5] + passage + own[2][5:])]
        kept = remove_repeats(spark.createDataFrame([(doc_id, t, "clash", 1) for t in texts], SCHEMA)).collect()
        assert sorted(w for r in kept for w in r.text.split()) == sorted(passage + sum(own, []))


def test_a_passage_shared_within_a_run_is_compared_once():
    shared = b" ".join(b"p%d" % i for i in range(50))
    texts = [b"own%d " % i + shared for i in range(400)]
    run = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(400), pa.int64()), "text": pa.array(texts, pa.binary())})
    compared = settled = 0
    for row in (row for batch in anchor_probes(4)(iter([run])) for row in batch.to_pylist()):
        entries = int(np.frombuffer(row["counts"], np.uint32).sum())
        compared, settled = compared + entries * (row["part"] >= 0), settled + entries * (row["part"] < 0)
    assert (compared, settled) == (400 + 41, 400 * 41)


def test_empty_table(spark):
    check(spark, [])
