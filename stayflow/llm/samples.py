"""What the text classifiers share: a bounded labelled sample and logistic calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import fold_column, whole_text

HELD_OUT = 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, most_chars: int) -> pd.DataFrame:
    """Up to ``most_rows`` labelled texts per class, and each class's weight in the whole table.

    Only documents outside the held-out fold count. Rows are chosen by a hash of the id,
    among texts of at most ``most_chars`` characters, so the sample's size is bounded
    whatever the tables hold. Returns text, lang, label and weight.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label")).where(fold_column("label_id") != HELD_OUT)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    short = docs.where(F.length(whole_text()).between(1, most_chars)).select("doc_id", "lang", whole_text().alias("text"))
    frames = []
    for value, size in sorted(sizes.items()):
        # Twice as many ids as wanted, since some texts are missing or too long.
        chosen = known.where(F.col("label") == value).orderBy(F.xxhash64("label_id"), "label_id").limit(2 * most_rows)
        frame = short.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select(
            "text", "lang", "label", F.xxhash64("doc_id").alias("place"))
        frame = frame.orderBy("place", "text").limit(most_rows).toPandas()
        frames.append(frame.assign(weight=size / max(1, len(frame))))
    columns = ["text", "lang", "label", "weight"]
    return pd.concat(frames, ignore_index=True)[columns] if frames else pd.DataFrame({c: [] for c in columns})


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weighted logistic regression by bounded Newton steps; the last coefficient is the intercept."""
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    weight = weight / weight.sum()
    coefficients = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * coefficients
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    scaled = coefficients[:-1] / spread
    return np.append(scaled, coefficients[-1] - scaled @ middle)
