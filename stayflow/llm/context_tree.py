"""Score texts with a language model: context-tree weighting over bytes.

A text is coded as its lower-cased words, a space between them and a line break at the end.
Each byte is eight binary decisions. For every context of zero to five
preceding bytes and every decision, the tree holds how often a 0 and a 1 followed in training,
and the Krichevsky-Trofimov estimate from these counts. A node's weighted
probability is half its own estimate and half the product of its longer
contexts' probabilities; from that follows how much each depth counts in a
prediction. The tree is computed bottom-up, predictions top-down.

All training texts count, and every context is kept, however rare:

1. tasks count bytes with the five before them, and words, and Spark adds the counts up;
2. contexts that end in the same two bytes form a subtree of their own, so the tree is weighted in
   parts; only what they tell their common ends of one byte and of none, at most 65,536 nodes, is worked out in one place;
3. each part turns the top's shares into the probability of every byte that any text has after its context;
4. texts look these up. The table goes to the tasks in slices of bounded size, as many as it takes, and each slice
   adds its share to a text's score.

Beside it stands a word-frequency baseline with exact counts, looked up in the same way.

Defined results: null texts are empty and consist of the end alone; rows that are equal
in id and text get equal scores; without training texts, every byte has the probability 1/256
and no word is known; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.lookup import Lookup
from stayflow.llm.packing import changes, hashes
from stayflow.llm.text import ASCII_LOWER, fold, fold_column, map_batches, saved, text_batches, whole_text

DEPTH, HELD_OUT = 5, 1
#: Nodes with contexts of up to one byte: the byte, then a 1 and the bits so far.
TOP_NODES = 1 << 16
PART_KEYS = 500_000
PAD = b" " * DEPTH
SPACE, BREAK = 32, 10
WORD, GRAM = 0, 1
UNSEEN = np.uint64(1 << 63)
HALF = float(np.log10(0.5))
SUMS = ("n_tokens", "n_known", "n_bytes", "logs", "score")


def coded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place's last bytes as one number, which places count, and where texts begin.

    Every text is led in by spaces. Inside a text no space follows a space or a line break, so
    such places belong to the lead-in.
    """
    pieces = [PAD + b" ".join(text.translate(ASCII_LOWER).split()) + b"\n" for text in texts]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(data) - DEPTH
    grams = np.zeros(n, np.uint64)
    for i in range(DEPTH + 1):
        grams <<= np.uint64(8)
        grams |= data[i:i + n]
    before, byte = data[DEPTH - 1:-1], data[DEPTH:]
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    return grams, (byte != SPACE) | ((before != SPACE) & (before != BREAK)), starts


def merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams = grams[order]
    firsts = np.flatnonzero(changes(grams))
    return grams[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs."""
    keys = np.sort(keys)
    firsts = np.flatnonzero(changes(keys))
    return keys[firsts], np.diff(np.append(firsts, len(keys)))


def words_of_all(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text's end being one, and how many each text has."""
    words = [[*text.translate(ASCII_LOWER).split(), b""] for text in texts]
    return hashes([w for own in words for w in own]), np.fromiter(map(len, words), np.int64, len(words))


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and bytes with the context before them, with their training counts over the whole task.

    Bytes of held-out texts are listed too, with a count of 0.
    """
    totals = {kind: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for kind in (WORD, GRAM)}
    for ids, nulls, texts in text_batches(batches, 1 << 22):
        learned = np.array([fold(None if null else i) != HELD_OUT for i, null in zip(ids.tolist(), nulls, strict=True)])
        grams, inside, starts = coded(texts)
        unseen = np.repeat(~learned, np.diff(np.append(starts, len(grams))))
        grams, counts = tally(np.where(unseen, grams | UNSEEN, grams)[inside])
        words, sizes = words_of_all(texts)
        found = {WORD: tally(words[np.repeat(learned, sizes)]), GRAM: (grams & ~UNSEEN, np.where(grams & UNSEEN, 0, counts))}
        for kind, (keys, counts) in found.items():
            totals[kind] = merged(np.append(totals[kind][0], keys), np.append(totals[kind][1], counts))
    for kind, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                         names=["kind", "key", "n"])


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(changes(keys))
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after six steps up from ``x``."""
    steps = np.ones_like(x)
    for i in range(6):
        steps = steps * (x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def kt_code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a whole sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def decisions(grams: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zeros and ones at bit ``k`` after each context and start of a byte; keys are context, then a 1 and the bits so far."""
    keys = decision_keys(grams, k)
    one = next_bit(grams, k)
    firsts = np.flatnonzero(changes(keys))
    if not len(firsts):
        return keys, np.zeros(0), np.zeros(0)
    return keys[firsts], np.add.reduceat(np.where(one, 0.0, counts), firsts), np.add.reduceat(np.where(one, counts, 0.0), firsts)


def decision_keys(grams: np.ndarray, k: int) -> np.ndarray:
    return (grams & ~np.uint64(255)) | np.uint64(1 << k) | ((grams & np.uint64(255)) >> np.uint64(8 - k))


def next_bit(grams: np.ndarray, k: int) -> np.ndarray:
    return (grams >> np.uint64(7 - k)) & np.uint64(1) == 1


def cut_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys with only the last ``depth`` bytes of their context."""
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


@dataclass
class Level:
    """Nodes of one depth for one bit: counts, estimates of a 1, and how much of a prediction each node keeps."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stay: np.ndarray

    @property
    def estimate(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def weighted_level(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> Level:
    """``longer`` is the log probability that all longer contexts of a node give together; none at the full depth."""
    alone = kt_code(zeros, ones)
    if longer is None:
        return Level(keys, zeros, ones, alone, np.ones(len(keys)))
    weighted = np.logaddexp(alone, longer) - np.log(2)
    return Level(keys, zeros, ones, weighted, np.exp(alone - np.log(2) - weighted))


def subtree_levels(grams: np.ndarray, counts: np.ndarray, k: int) -> list[Level]:
    """Nodes of bit ``k`` with contexts of two bytes to the full depth, shortest first. ``grams`` holds whole subtrees."""
    levels: list[Level] = []
    for depth in range(DEPTH, 1, -1):
        keys, zeros, ones = decisions(grams, counts, k)
        longer = None
        if levels:
            longer = np.bincount(np.searchsorted(keys, cut_context(levels[0].keys, depth)), levels[0].weighted, len(keys))
        levels.insert(0, weighted_level(keys, zeros, ones, longer))
        grams, counts = merged(cut_context(grams, depth - 1), counts)
    return levels


def whole_part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    found = [(b.column("key").to_numpy(), b.column("n").to_numpy()) for b in batches]
    keys, counts = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
    order = np.argsort(keys)
    return keys[order].view(np.uint64), counts[order]


def weigh_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a part's subtrees tell the nodes above them."""
    grams, counts = whole_part(batches)
    grams, counts = grams[counts > 0], counts[counts > 0]
    sums = np.zeros((3, TOP_NODES))
    for k in range(8):
        lowest = subtree_levels(grams, counts, k)[0]
        node = cut_context(lowest.keys, 1).astype(np.int64)
        sums += [np.bincount(node, values, TOP_NODES) for values in (lowest.zeros, lowest.ones, lowest.weighted)]
    node = np.flatnonzero(sums[0] + sums[1])
    yield pa.RecordBatch.from_arrays([pa.array(node), *(pa.array(s[node]) for s in sums)], names=["node", "zeros", "ones", "longer"])


@dataclass
class Top:
    """For each node with a context of one byte: its prediction of a 1, and what it leaves to longer contexts."""

    prediction: np.ndarray
    done: np.ndarray
    share: np.ndarray


def top_of_tree(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Top:
    zeros, ones, longer = (np.bincount(node, values, TOP_NODES) for values in (zeros, ones, longer))
    every = np.arange(TOP_NODES)
    one_byte = weighted_level(every, zeros, ones, longer)
    root = every & 255
    seen = zeros + ones > 0
    no_byte = weighted_level(every[:256], *(np.bincount(root, values * seen, 256) for values in (zeros, ones, one_byte.weighted)))
    done, share = (no_byte.stay * no_byte.estimate)[root], 1 - no_byte.stay[root]
    # What was never seen after a byte is predicted without it; without any count the estimate is a half.
    prediction = np.where(seen, done + share * one_byte.estimate, no_byte.estimate[root])
    return Top(prediction, done + share * one_byte.stay * one_byte.estimate, share * (1 - one_byte.stay))


def predict(grams: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """log10 of each byte's probability after its context, from the longest contexts that have met its decisions."""
    total, known = np.zeros(len(grams)), counts > 0
    for k in range(8):
        wanted = decision_keys(grams, k)
        one = top.prediction[cut_context(wanted, 1).astype(np.int64)]
        above: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        for depth, level in enumerate(subtree_levels(grams[known], counts[known], k), 2):
            shorter = cut_context(level.keys, depth - 1)
            if above is None:
                at = shorter.astype(np.int64)
                done, share = top.done[at], top.share[at]
            else:
                at = np.searchsorted(above[0], shorter)
                done, share = above[1][at], above[2][at]
            cut = cut_context(wanted, depth)
            at = np.minimum(np.searchsorted(level.keys, cut), len(level.keys) - 1)
            if len(level.keys):
                one = np.where(level.keys[at] == cut, (done + share * level.estimate)[at], one)
            above = level.keys, done + share * level.stay * level.estimate, share * (1 - level.stay)
        total += np.log10(np.where(next_bit(grams, k), one, 1 - one))
    return total


def predictor(top: Top):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = whole_part(source)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(predict(grams, counts, top).astype(np.float32))], names=["key", "value"])

    return batches


def predictions(grams: DataFrame) -> DataFrame:
    """The probability of every byte after its context that any text has: key and value (log10)."""
    parts = grams.count() // PART_KEYS + 1
    ends = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(0xFFFF))
    subtrees = grams.select("key", "n").repartition(parts, ends)
    told = map_batches(subtrees, weigh_subtrees, "node long, zeros double, ones double, longer double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow()
    top = top_of_tree(*(told[c].to_numpy() for c in ("node", "zeros", "ones", "longer")))
    return saved(map_batches(subtrees, predictor(top), "key long, value float"), "byte-probabilities")


def scorer(shared: Broadcast):
    """What one slice of both tables adds to each text."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = RowKeys(source)
        bytes_seen, words_seen = shared.value
        for ids, nulls, texts in text_batches(rows, 1 << 19):
            grams, inside, starts = coded(texts)
            found = np.where(inside, bytes_seen.get(grams), 0)
            words, sizes = words_of_all(texts)
            counts = words_seen.get(words)
            firsts, known = np.cumsum(sizes) - sizes, ~np.isnan(counts)
            logs = np.where(known, np.log10(np.where(known, counts, 0) + 0.5) - HALF, 0)
            sums = (sizes, np.add.reduceat(known.astype(np.int64), firsts), np.add.reduceat(inside.astype(np.int64), starts),
                    np.add.reduceat(logs, firsts), np.add.reduceat(np.nan_to_num(found.astype(float)), starts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64(), mask=nulls), rows.take(len(ids)), *map(pa.array, sums)],
                                             names=["doc_id", "row", *SUMS])

    return batches


class RowKeys:
    """Batches passed on, with their row keys set aside in order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        self.batches, self.keys = batches, []

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for batch in self.batches:
            self.keys += batch.column("row").to_pylist()
            yield batch

    def take(self, n: int) -> pa.Array:
        taken, self.keys = self.keys[:n], self.keys[n:]
        return pa.array(taken, pa.int64())


def lookup(table: DataFrame, value_type: type) -> Lookup:
    rows = table.toArrow()
    return Lookup(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy().astype(value_type))


def score_texts(docs: DataFrame, slice_keys: int = 1 << 22) -> DataFrame:
    """Per document row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Tasks hold about ``slice_keys`` byte probabilities and as many word counts at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"),
                        F.xxhash64("doc_id", whole_text()).alias("row"))
    counted = saved(map_batches(texts.select("doc_id", "text"), count_keys, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n")), "corpus-counts")
    words = counted.where(F.col("kind") == WORD).select("key", F.col("n").alias("value"))
    vocabulary, trained = words.agg(F.count("key"), F.coalesce(F.sum("value"), F.lit(0))).first()
    in_context = predictions(counted.where(F.col("kind") == GRAM))
    slices = max(vocabulary, in_context.count()) // slice_keys + 1
    own_slice, parts = F.pmod(F.xxhash64("key"), F.lit(slices)), []
    for i in range(slices):
        tables = lookup(in_context.where(own_slice == i), np.float32), lookup(words.where(own_slice == i), np.float64)
        parts.append(map_batches(texts, scorer(docs.sparkSession.sparkContext.broadcast(tables)),
                                 "doc_id long, row long, n_tokens long, n_known long, n_bytes long, logs double, score double"))
    scored = parts[0] if slices == 1 else added_up(parts)
    return scored.select(
        "doc_id", (fold_column() == HELD_OUT).alias("held_out"), "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("n_tokens") * (HALF - float(np.log10(trained + 0.5 * (vocabulary + 1))))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def added_up(parts: list[DataFrame]) -> DataFrame:
    """Each text's sums over all slices. Rows equal in id and text fall together and are taken apart again."""
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    copies = F.count(F.lit(1)) / len(parts)
    sums = both.groupBy("doc_id", "row").agg(
        copies.cast("int").alias("copies"),
        *[F.max(c).alias(c) for c in ("n_tokens", "n_bytes")], *[(F.sum(c) / copies).alias(c) for c in ("n_known", "logs", "score")])
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).withColumn("n_known", F.col("n_known").cast("long"))
