"""Score text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are trained, one on texts labelled good, one on texts labelled
bad. A text is compressed with both; whichever dictionary saves more tells which kind
it resembles. The difference of the compressed sizes, normalised by the larger, is
turned into a probability by logistic regression on labelled texts that
neither dictionary saw. How far the text shrinks at all enters that calibration too,
because a difference weighs more in a text that compresses less.

Texts are compressed in pieces of ``PIECE`` bytes, each afresh, and the sizes added up: within
a long text, later parts would otherwise be matched to earlier ones and not to the dictionaries.

The labelled sample is bounded (``most_rows`` texts per class, ``most_chars`` characters each); every
document is scored by its whole text and by nothing else.

Defined results: null and empty texts get the score of an empty text; with labels of one class
only, or none, every score is that class's share (0.5 without labels); rows that repeat an id
are scored each by its own text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stayflow.llm.samples import HELD_OUT, fit_logistic, labelled_sample
from stayflow.llm.text import fold, id_and_bytes, map_batches, text_batches

LEVEL, DICTIONARY_BYTES, PIECE = 3, 112_640, 4096
SCORED = "doc_id long, held_out boolean, score double, predicted int"


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    coefficients: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        cut = [[text[i:i + PIECE] for i in range(0, max(1, len(text)), PIECE)] for text in texts]
        sizes = []
        for dictionary in (self.good, self.bad):
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
            sizes.append(np.array([sum(len(packer.compress(piece)) for piece in pieces) for pieces in cut], float))
        good, bad = sizes
        shrunk = np.log(np.minimum(good, bad) / np.array([len(text) + 16 * len(pieces) for text, pieces in zip(texts, cut, strict=True)]))
        return np.column_stack([(good - bad) / np.maximum(good, bad), shrunk, shrunk**2])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        logits = np.full(len(texts), self.coefficients[-1])
        if self.good and texts:
            logits += self.features(texts) @ self.coefficients[:-1]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def dictionaries(classes: list[list[bytes]]) -> list[bytes]:
    """Trained dictionaries of one size; where there are too few texts to train on, equal lengths of the texts."""
    smallest = min(sum(map(len, texts)) for texts in classes)
    try:
        return [zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, smallest // 8)), texts).as_bytes() for texts in classes]
    except zstandard.ZstdError:
        size = max(8, min(DICTIONARY_BYTES, smallest))
        return [b"\n".join(texts)[:size].ljust(8) for texts in classes]


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """Every other text of each class trains the dictionaries, the rest calibrate the score."""
    share = sample.groupby("label")["weight"].sum()
    if len(share) < 2 or sample["label"].value_counts().min() < 4:
        rate = float(share.get(1, 0) / share.sum()) if len(share) else 0.5
        return QualityModel(b"", b"", np.array([np.log((rate + 1e-3) / (1 - rate + 1e-3))]))
    turn = sample.groupby("label").cumcount() % 2 == 0
    texts = sample["text"].str.encode("utf-8")
    good, bad = dictionaries([list(texts[turn & (sample["label"] == value)]) for value in (1, 0)])
    model = QualityModel(good, bad, np.zeros(4))
    rest = sample[~turn]
    model.coefficients = fit_logistic(model.features(list(texts[~turn])), rest["label"].to_numpy(float), rest["weight"].to_numpy(float))
    return model


def scorer(model, threshold: float):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nulls, texts in text_batches(source):
            scores = model.scores(texts)
            held = [fold(None if null else i) == HELD_OUT for i, null in zip(ids.tolist(), nulls, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64(), mask=nulls), pa.array(held), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    return batches


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Per document row: doc_id, held_out, score (chance of good quality) and predicted."""
    model = fit_quality(labelled_sample(docs, labels, "quality", most_rows, most_chars))
    return map_batches(id_and_bytes(docs), scorer(model, threshold), SCORED)
