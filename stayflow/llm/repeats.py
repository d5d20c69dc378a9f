"""Remove passages that occurred before: exact repeats of 20 words or more.

1. Anchors. Each document is cut into blocks of ten words, and every block is
   indexed by its hash; every rolling ten-word window of every document is a
   probe. A repeated run of 20 words holds a whole block of either document, so
   it holds an anchor: a block that some other probe matches.
2. Extension. Around anchors, all 20-word windows are compared across the
   corpus by a 64-bit hash and an independent one that deals them out. A
   window that also starts earlier (smaller id, or same document and earlier
   start) is a repeat; runs of such windows are the maximal repeats.
3. Removal. Words covered by a repeat go, the others stay.

Hashes travel as packed arrays, one row per bucket and run of documents, so
the shuffle moves about five bytes per word and no row per word. The number of buckets
follows the amount of text. A window that a run of documents holds more than once is
settled there: all its occurrences but one go straight to their documents. So a passage
that very many documents share adds one entry per run to its bucket, not one per document.

Every row is a document of its own, known by a hash of its id and text; the id only says
which comes first.

Defined results: null texts have no words; rows without an id come after all others; a hash
decides the order of different texts under one id; of rows equal in id and text one counts as
the first, and the others are repeats of it; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.packing import MESSAGE, by_part, changes, dealt, hashes, packed
from stayflow.llm.text import id_and_bytes, map_batches, text_batches

WINDOW, BLOCK = 20, 10
#: Text whose windows one task compares, on average.
PART_BYTES = 64 << 20
LAST = np.iinfo(np.int64).max
#: A row's place in the order of documents, and its own key.
PLACE = np.dtype([("doc", "i8"), ("row", "i8")])
NONE = np.zeros(0, np.uint32)
KEY, DEAL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def rolling(hashed: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    n = len(hashed) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = hashed[:n].copy()
    for i in range(1, size):
        out *= factor
        out += hashed[i:i + n]
    out ^= out >> np.uint64(32)
    return out * factor


def home(rows: np.ndarray, parts: int) -> np.ndarray:
    """The part where all of a document's entries meet."""
    return (((rows.view(np.uint64) * KEY) >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)


def sent_home(ids: np.ndarray, counts: np.ndarray, chosen: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    docs = np.repeat(np.arange(len(ids)), counts)[chosen]
    return packed(home(ids, parts)[docs], docs, ids, values[chosen], NONE)


def settled(rows: np.ndarray, parts: int) -> np.ndarray:
    """Parts below zero, for entries that need no comparison; they are dealt out by document."""
    return -1 - home(rows, parts)


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with everything found in it."""
    for _, ids, counts, values, _ in by_part(batches, np.uint32):
        doc = np.repeat(ids, counts)
        order = np.argsort(doc, kind="stable")
        firsts = np.flatnonzero(changes(doc[order]))
        data = values[order]
        found = [data[a:b].tobytes() for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(data)], strict=True)]
        own = doc[order][firsts]
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found, pa.binary())], names=["found_row", "found"])


def anchor_probes(parts: int):
    """Every rolling block-long window, marked where it is a block of its document.

    Of a window found several times in a run of documents, one goes to be compared, a block if there is one. All
    of them count as anchors already: the exact comparison that follows decides what repeats.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, texts in text_batches(source, 1 << 24):
            words = [text.split() for text in texts]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            hashed = rolling(hashes([w for x in words for w in x]), BLOCK, KEY)
            docs = np.repeat(np.arange(len(sizes)), sizes)[:len(hashed)]
            place = np.arange(len(hashed)) - (np.cumsum(sizes) - sizes)[docs]
            inside = place + BLOCK <= sizes[docs]
            hashed, docs, place = hashed[inside], docs[inside], place[inside]
            part = ((hashed >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
            block = place % BLOCK == 0
            # The lowest bit of a hash is free; here it puts blocks before the windows that equal them.
            order = np.argsort((hashed & ~np.uint64(1)) | ~block)
            first = changes(hashed[order] >> np.uint64(1))
            single = first & np.append(first[1:], True)
            sent, several = np.sort(order[first]), np.sort(order[~single])
            keys = short_keys(hashed)
            yield packed(part[sent], docs[sent], rows, keys[sent] | block[sent], NONE)
            yield packed(settled(rows, parts)[docs[several]], docs[several], rows, keys[several], NONE)

    return batches


def short_keys(hashed: np.ndarray) -> np.ndarray:
    """31 bits of a hash, above a free lowest bit."""
    return hashed.astype(np.uint32) & np.uint32(0xFFFFFFFE)


def find_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Probes that match a block at another place."""
    for part, ids, counts, keys, _ in by_part(batches, np.uint32):
        if part < 0:
            yield sent_home(ids, counts, np.ones(len(keys), bool), keys, parts)
            continue
        order = np.argsort(keys)
        ordered = keys[order]
        firsts = np.flatnonzero(changes(ordered >> 1))
        sizes = np.diff(np.append(firsts, len(ordered)))
        # A block's mark is the lowest bit, so it sorts last among equal hashes.
        matched = (sizes > 1) & (ordered[firsts + sizes - 1] & 1 == 1)
        chosen = np.zeros(len(keys), bool)
        chosen[order] = np.repeat(matched, sizes)
        yield sent_home(ids, counts, chosen, keys & np.uint32(0xFFFFFFFE), parts)


def extend_anchors(parts: int):
    """All windows that hold an anchor of their document, to be compared exactly.

    Of equal windows in a batch only the first can be the first of all; the others are repeats already.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids = np.zeros(len(batch), PLACE)
            ids["doc"] = batch.column("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False)
            ids["row"] = batch.column("row").to_numpy(zero_copy_only=False)
            found = []
            for row in np.lexsort((ids["row"], ids["doc"])).tolist():
                text, anchors = batch.column("text")[row], batch.column("found")[row]
                hashed = hashes(text.as_py().split())
                n = len(hashed) - WINDOW + 1
                if n < 1:
                    continue
                seeds = np.flatnonzero(np.isin(short_keys(rolling(hashed, BLOCK, KEY)), np.frombuffer(anchors.as_py(), np.uint32)))
                starts = np.flatnonzero(covered(np.maximum(seeds - (WINDOW - BLOCK), 0), seeds + 1, n))
                deal = (rolling(hashed, WINDOW, DEAL)[starts] >> np.uint64(33)) % np.uint64(parts)
                found.append((deal.astype(np.int32), np.full(len(starts), row), rolling(hashed, WINDOW, KEY)[starts], starts.astype(np.uint32)))
            if found:
                part, docs, keys, starts = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(keys, kind="stable")
                first, later = np.sort(order[changes(keys[order])]), np.sort(order[repeated(order, keys, ids["row"][docs], starts)])
                yield packed(part[first], docs[first], ids, keys[first], starts[first])
                yield packed(settled(ids["row"].copy(), parts)[docs[later]], docs[later], ids, NONE, starts[later])

    return batches


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Marks of the first ``n`` places that lie in any of the ranges."""
    steps = np.bincount(np.minimum(starts, n), minlength=n + 1) - np.bincount(np.minimum(ends, n), minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def repeated(order: np.ndarray, keys: np.ndarray, row: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks of windows that also start earlier, in an order by key and then by place."""
    firsts = np.flatnonzero(changes(keys[order]))
    first = np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))
    return (row[order] != row[first]) | (starts[order] != starts[first])


def find_repeats(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Starts of windows whose words also start earlier."""
    for part, ids, counts, keys, starts in by_part(batches, np.uint64, PLACE):
        later = np.ones(len(starts), bool)
        if part >= 0:
            doc, row = np.repeat(ids["doc"], counts), np.repeat(ids["row"], counts)
            order = np.lexsort((starts, row, doc, keys))
            later[order] = repeated(order, keys, row, starts)
        yield sent_home(ids["row"].copy(), counts, later, starts, parts)


def remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, found, copy in zip(batch.column("text"), batch.column("found"), batch.column("copy").to_pylist(), strict=True):
            words = text.as_py().split()
            sizes.append(len(words))
            if copy > 1 and len(words) >= WINDOW:
                words = []
            elif found.is_valid:
                starts = np.frombuffer(found.as_py(), np.uint32).astype(np.int64)
                gone = covered(starts, starts + WINDOW, len(words))
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_words, n_removed and text, the kept words joined by spaces."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))

    def compared(messages: DataFrame, find) -> DataFrame:
        found = map_batches(dealt(messages, parts), partial(find, parts=parts), MESSAGE)
        return map_batches(dealt(found, parts), gather, "found_row long, found binary")

    texts = id_and_bytes(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    same = F.col("row") == F.col("found_row")
    anchors = compared(map_batches(texts.select(F.col("row").alias("doc_id"), "text"), anchor_probes(parts), MESSAGE), find_anchors)
    near = texts.join(anchors, same, "left").where("found is not null").select("doc_id", "row", "text", "found")
    # Fewer parts here: a document has fewer windows left, and each part names it again.
    repeats = compared(map_batches(near, extend_anchors(max(1, parts // 4)), MESSAGE), find_repeats)
    copies = texts.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row")))
    marked = copies.join(repeats, same, "left").select("doc_id", "text", "found", "copy")
    return map_batches(marked, remove_words, "doc_id long, n_words long, n_removed long, text string")
