"""Context-tree weighting against the plain recursion, and exact word counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayflow.llm.context_tree import DEPTH, coded, merged, predict, score_texts, tally, top_of_tree, weigh_subtrees

SCHEMA = "doc_id long, text string, row long, score string"


def recursion(texts, queries):
    """Weighted probabilities and mixed predictions straight from the definition."""
    counts = {}
    for text in texts:
        data = b" " * DEPTH + text + b"\n"
        for i in range(DEPTH, len(data)):
            for k in range(8):
                bit, node = data[i] >> (7 - k) & 1, (1 << k) | data[i] >> (8 - k)
                for d in range(DEPTH + 1):
                    counts.setdefault((data[i - d:i], node), [0, 0])[bit] += 1

    def kt(z, o):
        return math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.log(math.pi) - math.lgamma(z + o + 1)

    longer = {}
    for context, node in counts:
        if context:
            longer.setdefault((context[1:], node), []).append((context, node))
    weighted = {}
    for key in sorted(counts, key=lambda x: -len(x[0])):
        own = kt(*counts[key])
        below = sum(weighted[k] for k in longer.get(key, []))
        weighted[key] = own if len(key[0]) == DEPTH else np.logaddexp(own, below) - math.log(2)

    def one(context, node):
        total, share = 0.0, 1.0
        for d in range(DEPTH + 1):
            key = (context[DEPTH - d:], node)
            if key not in counts:
                return total + share * last if d else 0.5
            last = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
            stay = 1.0 if d == DEPTH else math.exp(kt(*counts[key]) - math.log(2) - weighted[key])
            total, share, keep = total + share * stay * last, share * (1 - stay), (total, share)
        return keep[0] + keep[1] * last

    out = []
    for context, byte in queries:
        p = 0.0
        for k in range(8):
            q = one(context, (1 << k) | byte >> (8 - k))
            p += math.log10(q if byte >> (7 - k) & 1 else 1 - q)
        out.append(p)
    return out


def check(spark, rows, **options):
    got = score_texts(spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA), **options).collect()
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    tokens = [[*(t or "").encode().translate(lower).split(), b""] for _, t in rows]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for words, h in zip(tokens, held) if not h for w in words)
    n, v = sum(counts.values()), len(counts)
    want = [(i, h, len(w), sum(x in counts for x in w), n, sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w))
            for (i, _), w, h in zip(rows, tokens, held)]
    key = lambda r: tuple((x is not None, x) for x in r[:4])
    got, want = sorted(got, key=lambda r: (key(r), r.base_score)), sorted(want, key=lambda r: (key(r), r[5]))
    assert [tuple(r)[:5] for r in got] == [r[:5] for r in want]
    assert [r.base_score for r in got] == pytest.approx([r[5] for r in want], rel=1e-9)
    data = [b" ".join(words[:-1]) for words in tokens]
    places = [[(x[i:i + DEPTH], x[i + DEPTH]) for i in range(len(x) - DEPTH)] for x in (b" " * DEPTH + d + b"\n" for d in data)]
    known = list({place for own in places for place in own})
    log = dict(zip(known, recursion([d for d, h in zip(data, held) if not h], known)))
    scores = sorted((key((i, h, len(w), 0)), sum(log[p] for p in own)) for (i, _), h, w, own in zip(rows, held, tokens, places))
    assert sorted((key((r.doc_id, r.held_out, r.n_tokens, 0)), r.score) for r in got) == [(k, pytest.approx(s, rel=1e-5)) for k, s in scores]


@pytest.mark.parametrize("slice_keys", [1 << 22, 300])
def test_odd_rows(spark, slice_keys):
    rows = [(i, f"Some words {i % 7} come back, a\tB c" * (i % 4)) for i in range(60)]
    check(spark, [*rows, (100, None), (101, " \n"), (102, "x"), (102, "x"), (102, "other"), (None, "null id"), (103, "long text " * 30000)], slice_keys=slice_keys)


def test_beats_word_frequencies_on_held_out_texts(spark, root_dir):
    scored = score_texts(spark.read.parquet(f"{root_dir}/sf0.1/documents.parquet")).where("held_out").toPandas()
    assert scored["score"].sum() > scored["base_score"].sum()
    assert 1 < (scored["bits_per_byte"] * 1).median() < 4


def test_predictions_of_all_bytes_add_up():
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices(["ab", "c", "é", "d"], k=rng.randrange(1, 5))) for _ in range(12)).encode() for _ in range(12)]
    grams, inside, _ = coded(texts)
    seen = tally(grams[inside])
    contexts = [b"ab ab", b"zzzab", b"     ", b"c\xc3\xa9ab", b"qqqqq"]
    asked = np.array([int.from_bytes(c + bytes([b]), "big") for c in contexts for b in range(256)], np.uint64)
    keys, counts = merged(np.append(seen[0], asked), np.append(seen[1], np.zeros(len(asked), np.int64)))
    told = next(weigh_subtrees([pa.record_batch({"key": keys.view(np.int64), "n": counts})]))
    got = predict(keys, counts, top_of_tree(*(c.to_numpy() for c in told.columns)))[np.searchsorted(keys, asked)]
    assert np.allclose((10.0 ** got.reshape(len(contexts), 256)).sum(axis=1), 1)
    assert np.allclose(got, recursion(texts, [(c, b) for c in contexts for b in range(256)]))


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    check(spark, [(8, "only held out")] if zlib.crc32(b"8") % 5 == 1 else [(8, "only one")])
