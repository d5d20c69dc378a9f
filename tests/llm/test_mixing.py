"""Source mixing: targets by hand, words taken near them, copies spread over shards."""

from __future__ import annotations

import numpy as np
import pytest

from stayflow.llm.mixing import deal, mix_sources, plan_mix, targets

SCHEMA = "doc_id long, text string, source string, size long, shard string"


def test_targets_share_by_weight_up_to_three_passes():
    assert targets([100, 100], [1, 1]) == [100, 100]
    assert targets([10, 100, 100], [5, 2, 1]) == [30, pytest.approx(120), pytest.approx(60)]
    assert targets([0, 0], [5, 2]) == [0, 0] and targets([], []) == []
    assert sum(targets([1, 2, 300, 9], [5, 2, 1, 5])) == pytest.approx(312)


def test_tree_deals_every_block_once():
    quotas = np.array([100, 0, 7, 1])
    dealt = deal(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(0) == quotas).all()
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 3


def rows():
    out = [(i, "w " * (1 + i * 37 % 400), f"s{i % 4}") for i in range(1200)]
    return out + [(5000 + i, "x y z", None) for i in range(30)] + [(6000, None, "s1"), (6001, "", "s2"), (None, "a b", None), (7000, "a", "s0"), (7000, "a", "s0")]


def test_taken_words_come_near_targets(spark):
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows()], SCHEMA)
    plan = plan_mix(df, block_words=8000, shard_words=20_000).toPandas()
    assert len(plan) == len(rows())
    assert (plan["taken"] <= 3 * plan["size"]).all()
    assert plan["taken"].sum() == pytest.approx(plan["size"].sum(), abs=60)
    for _, group in plan.groupby("source", dropna=False):
        assert group["size"].sum() == group["source_size"].iloc[0]
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 30
    again = plan_mix(df.repartition(7), block_words=8000, shard_words=20_000).toPandas()
    assert sorted(zip(plan["place"], plan["taken"], plan["shards"].map(tuple))) == sorted(zip(again["place"], again["taken"], again["shards"].map(tuple)))
    assert len({s for x in plan["shards"] for s in x}) > 5
    mixed = mix_sources(df, block_words=8000, shard_words=20_000)
    assert mixed.columns == df.columns
    copies = plan.assign(n=plan["shards"].map(len)).groupby("doc_id")["n"].sum()
    got = mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert {k: v for k, v in copies.items() if v} == {k: v for k, v in got.items() if k == k}


def test_sizes_sources_and_targets_as_counted_in_python(spark):
    texts = ["a\u00a0b c", "  x\ty\n\nz ", None, "", "\u2003", "one\x0btwo\x1cthree"]
    data = [(i, texts[i % 6] if i % 7 else "w " * i, ["b", "B", None, "\u00e9", "a"][i * i % 5]) for i in range(400)]
    sizes = [len((text or "").encode().split()) for _, text, _ in data]
    own = {source: sum(n for n, row in zip(sizes, data, strict=True) if row[2] == source) for _, _, source in data}
    order = sorted(s for s in own if s is not None) + [None]
    weights, left, target = dict(zip(order, (5, 2, 1, 5, 2), strict=False)), sum(sizes), {}
    while over := [s for s in own if s not in target and left * weights[s] > 3 * own[s] * sum(weights[x] for x in own if x not in target)]:
        target |= {s: 3 * own[s] for s in over}
        left = sum(sizes) - sum(target.values())
    rest = sum(weights[s] for s in own if s not in target)
    target |= {s: left * weights[s] / rest for s in own if s not in target}
    plan = plan_mix(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in plan} == {row[0]: (n, own[row[2]]) for row, n in zip(data, sizes, strict=True)}
    for r in plan:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] in {k * r["size"] for k in range(4)}


def test_whole_documents_are_shuffled_once(spark):
    df = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    plan = mix_sources(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, "", "a", 1, "")], SCHEMA)).count() in (0, 1)
