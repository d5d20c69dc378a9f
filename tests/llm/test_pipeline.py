"""The corpus pipeline on small tables: each stage's decisions take effect."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs, sizes = spark.read.parquet(f"{odd}/documents.parquet"), []
    for name, stage in STAGES[:3]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        sizes.append((docs.count(), out.count()))
        docs = out.cache()
    assert all(0.5 * before < after < before for before, after in sizes)


def test_whole_run(spark, odd):
    tokens = run(spark, odd)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "ids"]
    assert tokens.where("size(ids) <> n_tokens or element_at(ids, -1) <> 1").count() == 0 and tokens.count() > 300
