"""Text classifiers: held-out accuracy on stored labels, and odd tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd

from stayflow.llm.quality_model import PIECE, fit_quality, score_quality
from stayflow.llm.toxicity import remove_toxic, score_toxicity

SCHEMA = "doc_id long, text string, lang string, label int, score double"


def area(scores, labels):
    """Chance that a text of class 1 scores above one of class 0."""
    ones = [s for s, y in zip(scores, labels) if y == 1]
    zeros = [s for s, y in zip(scores, labels) if y == 0]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def held_out(spark, folder, score, label):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, labels).toPandas()
    assert len(scored) == docs.count() and scored["score"].between(0, 1).all()
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in zip(scored["doc_id"], scored["held_out"]))
    return scored[scored["held_out"]].merge(labels.select("doc_id", label).toPandas(), on="doc_id")


def test_quality_on_held_out_texts(spark, root_dir):
    rows = held_out(spark, f"{root_dir}/sf0.1", score_quality, "quality")
    assert area(rows["score"], rows["quality"]) > 0.97
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95


def test_toxicity_on_held_out_texts(spark, root_dir):
    rows = held_out(spark, f"{root_dir}/sf0.1", score_toxicity, "toxic")
    assert area(rows["score"], rows["toxic"]) > 0.93
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.95


def test_every_part_of_a_long_text_counts_alike():
    # Made-up texts: each class has words of its own.
    rng = random.Random(3)
    words = [["".join(rng.choices(letters, k=6)) for _ in range(400)] for letters in ("abcdefgh", "stuvwxyz")]
    say = lambda label, n: " ".join(rng.choices(words[label], k=n))
    model = fit_quality(pd.DataFrame([(say(i % 2, rng.randrange(20, 300)), i % 2, 1.0) for i in range(200)], columns=["text", "label", "weight"]))
    for label in (0, 1):
        piece = say(label, PIECE).encode()[:PIECE]
        assert np.allclose(*model.features([piece, piece * 100]))


def test_odd_tables(spark):
    rows = [(i, f"text {i} " * 20 + ("awful thing " if i % 3 == 0 else ""), None if i % 4 else "en", 1, 0.5) for i in range(90)]
    rows += [(200, None, None, 1, None), (201, "", "en", 1, None), (202, "word " * 60000, "en", 1, None), (None, "x", "en", 1, None), (5, "again", "en", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    both = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(90)] + [(None, 1, 1), (201, None, None)], "doc_id long, quality int, toxic int")
    for labels in (both, both.where("toxic = 1"), both.limit(0)):
        for score in (score_quality, score_toxicity):
            got = score(docs, labels)
            assert got.count() == len(rows) and got.where("score is null or score < 0 or score > 1").count() == 0
            assert score(docs.limit(0), labels).count() == 0
    kept = remove_toxic(docs, both)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
