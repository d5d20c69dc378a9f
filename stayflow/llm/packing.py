"""Send hashes of words to the tasks that count them, as packed arrays.

A shuffled row holds all entries that one run of documents has for one part,
so moving a word costs its hash and little else. The entries' documents are
listed as runs: an id and how many of the following entries are its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

MESSAGE = "part int, ids binary, counts binary, keys binary, places binary"


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def packed(parts: np.ndarray, docs: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per part: its entries, and the documents they belong to as runs.

    Entries come in the order of their documents, or the runs are short. They may lack keys or places.
    """
    order = np.argsort(parts, kind="stable")
    parts, docs = parts[order], docs[order]
    runs = np.flatnonzero(changes(parts) | changes(docs))
    rows = np.flatnonzero(changes(parts[runs]))
    run_ends, ends = np.append(rows, len(runs)), np.append(runs[rows], len(parts))

    def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())

    counts = np.diff(np.append(runs, len(parts))).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[runs[rows]], pa.int32()), cut(ids[docs[runs]], run_ends), cut(counts, run_ends),
         *(cut(x[order] if len(x) else x, np.minimum(ends, len(x))) for x in (keys, places))],
        names=["part", "ids", "counts", "keys", "places"])


def changes(values: np.ndarray) -> np.ndarray:
    """Marks of entries that differ from the one before; the first always does."""
    return np.append(np.ones(min(1, len(values)), bool), values[1:] != values[:-1])


def by_part(batches: Iterator[pa.RecordBatch], key_type: np.typing.DTypeLike,
            id_type: np.typing.DTypeLike = np.int64) -> Iterator[tuple]:
    """One part after another: its number, document ids, run lengths, keys and places."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for part, group in groupby(rows, key=lambda row: row["part"]):
        columns = zip(*((r["ids"], r["counts"], r["keys"], r["places"]) for r in group), strict=True)
        yield part, *(np.frombuffer(b"".join(c), t) for c, t in zip(columns, (id_type, np.uint32, key_type, np.uint32), strict=True))


def dealt(messages: DataFrame, parts: int) -> DataFrame:
    """Bring each part's rows together. Every part has a task of its own, where hashing would put several into some."""
    return messages.repartitionById(parts, "part").sortWithinPartitions("part")
