"""The stay models: effects against an exact minimum, and scores on later years."""

from __future__ import annotations

import numpy as np
import pytest

from stayflow import jobs
from stayflow.plans.model import CATEGORICAL, NUMERIC, train_and_score
from stayflow.plans.odds import ATTRIBUTES, adoption_odds


def exact_effects(rows):
    """Newton's method on the penalised loss, over one column per attribute and level."""
    levels = sorted({(a, v) for row, _ in rows for a, v in zip(ATTRIBUTES, row)}, key=str)
    x = np.array([[1.0] + [dict(zip(ATTRIBUTES, row))[a] == v for a, v in levels] for row, _ in rows])
    y, w = np.array([float(hit) for _, hit in rows]), np.zeros(len(levels) + 1)
    penalty = np.eye(len(w))
    penalty[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return dict(zip(levels, np.exp(w[1:])))


def test_adoption_odds_are_the_exact_minimum(spark):
    rng = np.random.default_rng(2)
    rows = [((rng.choice(["Pug", "Boxer", "Akita", None]), rng.choice(["Adult", "Senior"]), rng.choice(["Stray", None]), "Normal",
              rng.choice(["Intact", "Neutered"]), int(rng.integers(2)), int(rng.integers(2)))) for _ in range(400)]
    rows = [(r, bool(rng.random() < (0.7 if r[0] == "Pug" else 0.3) + 0.2 * r[5])) for r in rows]
    schema = ", ".join(f"{a} {'int' if a in ('has_name', 'is_mix') else 'string'}" for a in ATTRIBUTES) + ", outcome_category string"
    fact = spark.createDataFrame([(*r, "Adoption" if hit else None) for r, hit in rows], schema)
    want = {(a, None if v is None else str(v)): o for (a, v), o in exact_effects(rows).items()}
    got = {(r.attribute, r.level): r.odds_ratio for r in adoption_odds(fact).collect()}
    assert got == {k: pytest.approx(v, rel=1e-4) for k, v in want.items()}
    assert {r.odds_ratio for r in adoption_odds(fact.where("outcome_category is null")).collect()} == {1.0}


def test_live_outcomes_are_told_better_than_by_type(spark, sf001):
    run = train_and_score(jobs._mart(spark, sf001).fact.cache())
    assert run.model.stages[-1].numFeatures == len(CATEGORICAL + NUMERIC)  # one each, however many breeds there are
    assert run.test_auc >= 0.7 and run.test_auc >= run.baseline_auc + 0.05
