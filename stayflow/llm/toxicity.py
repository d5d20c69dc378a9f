"""Score toxicity with a small convolutional network over hashed words.

Words are hashed to embedding rows, one for the whole word and one for its stem (the first
bytes), so that a word's unseen endings are known by the others. Filters of one, two and three words run over
the text, each keeps its largest answer (max pooling), and a logistic layer
turns those into a score. So one short passage is enough, wherever it stands in a long text.
The network is trained in numpy on a bounded labelled sample.

Languages differ in how high harmless texts score. For each language of the sample a threshold is
calibrated on texts kept out of training, and scores are shifted so that it lies
at 0.5. Which language a text has is guessed from its words; the ``lang``
column only names the groups while fitting and is never read for a score.

Defined results: null and wordless texts get the score of a text without words; without labels
of both classes every score is below 0.5; rows that repeat an id are scored each by its own
text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stayflow.llm.decontaminate import words_of
from stayflow.llm.quality_model import SCORED, scorer
from stayflow.llm.samples import labelled_sample
from stayflow.llm.text import byte_runs, id_and_bytes, map_batches

ROWS, LANGUAGE_ROWS, DEPTH, FILTERS, WIDTHS = 1 << 18, 1 << 14, 8, 8, (1, 2, 3)
STEM = 4
EPOCHS, BATCH, RATE = 12, 64, 0.05
#: Texts whose words are held as objects at once while fitting.
PIECE = 200


def word_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows (whole, stem) of all words, and where each text begins.

    Every text ends in empty places, so no filter crosses into the next.
    """
    split = [words_of(text) for text in texts]
    gap = max(WIDTHS)
    sizes = np.fromiter(map(len, split), np.int64, len(split)) + gap
    starts = np.cumsum(sizes) - sizes
    words = [w for own in split for w in own]
    rows = np.full((int(sizes.sum()), 2), ROWS, np.int32)
    inside = np.arange(len(words)) + np.repeat(np.arange(len(split)) * gap, sizes - gap)
    for i, pieces in enumerate((words, [b"^" + w[:STEM] for w in words])):
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(words))
        rows[inside, i] = (hashed & np.uint64(ROWS - 1)).astype(np.int32)
    return rows, starts


def sample_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``word_rows`` of many texts, hashed piece by piece."""
    parts = [word_rows(texts[i:i + PIECE]) for i in range(0, len(texts), PIECE)]
    before = np.cumsum([0, *(len(rows) for rows, _ in parts)])
    return np.concatenate([rows for rows, _ in parts]), np.concatenate([starts + n for (_, starts), n in zip(parts, before, strict=False)])


@dataclass
class ToxicityModel:
    words: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    languages: np.ndarray = field(default_factory=lambda: np.zeros((LANGUAGE_ROWS + 1, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.words[rows[..., 0]] + self.words[rows[..., 1]]

    def answers(self, vectors: np.ndarray, width: int) -> np.ndarray:
        filters = self.filters[width]
        out = vectors @ filters[0]
        for i in range(1, width):
            out[:-i] += vectors[i:] @ filters[i]
        return out

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        vectors = self.vectors(rows)
        pooled = [np.maximum(np.maximum.reduceat(self.answers(vectors, w), starts), 0) for w in WIDTHS]
        return np.column_stack(pooled) @ self.output[:-1] + self.output[-1]

    def language(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        at = np.where(rows[:, 0] == ROWS, LANGUAGE_ROWS, rows[:, 0] % LANGUAGE_ROWS)
        return np.add.reduceat(self.languages[at], starts).argmax(axis=1)

    def judged(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Logit and guessed language of each text."""
        rows, starts = word_rows(texts)
        return self.logits(rows, starts), self.language(rows, starts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        logits, language = self.judged(texts)
        logits = logits - self.thresholds[language]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))


def document_counts(rows: np.ndarray, starts: np.ndarray, groups: np.ndarray, n_groups: int, n_rows: int) -> np.ndarray:
    """In how many texts of each group each row occurs."""
    counts, ends = np.zeros((n_rows, n_groups)), np.append(starts[1:], len(rows))
    for first in range(0, len(starts), PIECE):
        last = min(first + PIECE, len(starts))
        text = np.repeat(np.arange(first, last), ends[first:last] - starts[first:last])
        pairs = np.unique(text[:, None] * (ROWS + 1) + rows[starts[first]:ends[last - 1]])
        text, row = pairs // (ROWS + 1), pairs % (ROWS + 1)
        known = row < ROWS
        np.add.at(counts, (row[known] % n_rows, groups[text[known]]), 1)
    return counts


def fit_toxicity(sample: pd.DataFrame, seed: int = 11) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    words = rng.normal(0, 0.05, (ROWS + 1, DEPTH)).astype(np.float32)
    filters = {w: rng.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS}
    model = ToxicityModel(words, filters, np.append(np.full(len(WIDTHS) * FILTERS, 0.1), -5.0).astype(np.float32))
    if sample["label"].nunique() < 2:
        words[:] = 0
        return model
    sample = sample.sample(frac=1, random_state=seed, ignore_index=True)
    texts, label = [t.encode() for t in sample["text"]], sample["label"].to_numpy(int)
    trained = np.arange(len(texts)) % 4 != 0
    rows, starts = sample_rows([t for t, x in zip(texts, trained, strict=True) if x])
    counts = document_counts(rows, starts, label[trained], 2, ROWS)
    totals = np.bincount(label[trained], minlength=2)
    # The first number of a word's vector starts as its log odds; words seen in few texts start near nothing.
    words[:ROWS] *= (counts.sum(axis=1) > 2)[:, None]
    words[ROWS] = 0
    odds = np.log((counts[:, 1] + 1) / (totals[1] + 2)) - np.log((counts[:, 0] + 1) / (totals[0] + 2))
    words[:ROWS, 0] = np.where(counts.sum(axis=1) > 2, odds / 2, 0)
    for w in WIDTHS:
        filters[w][:, 0] += 1 / w
    train(model, rows, starts, label[trained].astype(np.float32), rng)
    del rows, counts
    calibrate(model, [t for t, x in zip(texts, trained, strict=True) if not x], sample[~trained], sample)
    return model


def train(model: ToxicityModel, rows: np.ndarray, starts: np.ndarray, label: np.ndarray, rng: np.random.Generator) -> None:
    """Adagrad on the logistic loss; only the places that won the pooling learn."""
    ends = np.append(starts[1:], len(rows))
    seen = {"words": np.full(len(model.words), 1e-2, np.float32), "output": np.full(len(model.output), 1e-2, np.float32),
            **{w: np.full_like(f, 1e-2) for w, f in model.filters.items()}}
    for _ in range(EPOCHS):
        order = rng.permutation(len(starts))
        for i in range(0, len(order), BATCH):
            batch = order[i:i + BATCH]
            own = np.concatenate([rows[starts[d]:ends[d]] for d in batch])
            sizes = (ends - starts)[batch]
            first = np.cumsum(sizes) - sizes
            vectors, won, pooled = model.vectors(own), {}, []
            for w in WIDTHS:
                answers = model.answers(vectors, w)
                won[w] = np.stack([a + answers[a:a + n].argmax(axis=0) for a, n in zip(first, sizes, strict=True)])
                pooled.append(np.maximum(np.take_along_axis(answers, won[w], axis=0), 0))
            hidden = np.column_stack([*pooled, np.ones(len(batch), np.float32)])
            error = (1 / (1 + np.exp(-np.clip(hidden @ model.output, -30, 30))) - label[batch]) / len(batch)
            slope = error @ hidden
            back = np.split(error[:, None] * model.output[None, :-1] * (hidden[:, :-1] > 0), len(WIDTHS), axis=1)
            seen["output"] += slope**2
            model.output -= (RATE * slope / np.sqrt(seen["output"])).astype(np.float32)
            for w, g in zip(WIDTHS, back, strict=True):
                for k in range(w):
                    at = own[np.minimum(won[w] + k, len(own) - 1)]
                    filter_slope = np.einsum("nfd,nf->df", model.vectors(at), g)
                    word_slope = (g[:, :, None] * model.filters[w][k].T[None]).reshape(-1, DEPTH)
                    seen[w][k] += filter_slope**2
                    model.filters[w][k] -= RATE * filter_slope / np.sqrt(seen[w][k])
                    flat, word_slope = at.reshape(-1), np.repeat(word_slope, 2, axis=0)
                    np.add.at(seen["words"], flat, (word_slope**2).mean(axis=1))
                    np.add.at(model.words, flat, -RATE * word_slope / np.sqrt(seen["words"][flat])[:, None])
                    model.words[ROWS] = 0


def calibrate(model: ToxicityModel, texts: list[bytes], kept_out: pd.DataFrame, sample: pd.DataFrame) -> None:
    """Learn to tell languages, and for each the threshold with the fewest weighted errors."""
    names = sorted(sample["lang"].fillna("").unique())
    number = {name: i for i, name in enumerate(names)}
    rows, starts = sample_rows([t.encode() for t in sample["text"]])
    counts = document_counts(rows, starts, sample["lang"].fillna("").map(number).to_numpy(int), len(names), LANGUAGE_ROWS)
    rates = (counts + 0.1) / (counts.sum(axis=0) + 0.1 * LANGUAGE_ROWS)
    model.languages = np.append(np.log(rates), np.zeros((1, len(names))), axis=0).astype(np.float32)
    del rows
    logits, language = map(np.concatenate, zip(*(model.judged(texts[i:i + PIECE]) for i in range(0, len(texts), PIECE)), strict=True))
    label, weight = kept_out["label"].to_numpy(int), kept_out["weight"].to_numpy(float)
    overall = best_threshold(logits, label, weight)
    own = [best_threshold(logits[language == i], label[language == i], weight[language == i]) for i in range(len(names))]
    # A language with few texts leans on the threshold of all.
    n = [min((label[language == i] == value).sum() for value in (0, 1)) for i in range(len(names))]
    model.thresholds = np.array([(k * o + 20 * overall) / (k + 20) if k else overall for k, o in zip(n, own, strict=True)])


def best_threshold(logits: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the range of thresholds with the least weight of errors."""
    if len(set(label.tolist())) < 2:
        return 0.0
    order = np.argsort(logits)
    logits, signed = logits[order], np.where(label[order] == 1, weight[order], -weight[order])
    errors = np.append(0, np.cumsum(signed))
    least = np.flatnonzero(errors <= errors.min() + 1e-9)
    middle = least[len(least) // 2]
    return float((logits[max(middle - 1, 0)] + logits[min(middle, len(logits) - 1)]) / 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Per document row: doc_id, held_out, score (chance of toxicity) and predicted."""
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", most_rows, most_chars))
    return map_batches(id_and_bytes(docs), scorer(model, threshold), SCORED)


def remove_toxic(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """The documents without those scored as toxic, in one pass over them."""
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", most_rows, most_chars))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in byte_runs(batch.column("text"), 1 << 20):
                part = batch.slice(start, end - start)
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                yield part.filter(pa.array(model.scores(texts) < threshold))

    return map_batches(docs, keep, docs.schema)
