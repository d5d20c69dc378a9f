"""Find benchmark passages in documents by winnowing.

Words are runs of ASCII letters, digits and non-ASCII characters, without case.
A window is ten consecutive words of a benchmark item, or the whole item if
it is shorter. Each text keeps the least hash of every six consecutive five-word
grams, so two texts that share ten words share a kept hash. Items too short for
that promise are looked up by the hash of all their words. Documents and items
that share a hash are joined, and the windows of those items are then compared
with the document's words one by one: only real occurrences count.

Before the join, hashes no item has are dropped with a bit map of fixed size
made from the items. It only saves work: a full map lets everything through.

Defined results: null or wordless texts hit nothing; rows that repeat an id are
judged each by its own text, rows that repeat an item count as one; a null item
id is left out of the digest of ids but its hits count; empty tables give no hits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import ASCII_LOWER, id_and_bytes, map_batches, text_batches, whole_text

WINDOW, GRAM = 10, 5
MAP_BITS = 1 << 23
#: Lower-cases ASCII letters and turns ASCII characters that belong to no word into spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in ASCII_LOWER)
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashed: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order."""
    n = len(hashed) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = hashed[:n].copy()
    for i in range(1, size):
        out *= MIX
        out += hashed[i:i + n]
    out ^= out >> np.uint64(29)
    return out * MIX


def winnowed(grams: np.ndarray, span: int) -> np.ndarray:
    """The least value of every ``span`` consecutive ones."""
    n = len(grams) - span + 1
    if n < 1:
        return grams[:0]
    least = grams[:n].copy()
    for i in range(1, span):
        np.minimum(least, grams[i:i + n], out=least)
    return least


def item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of benchmark items: kept grams, or the one hash of a short item, with its length."""
    for ids, nulls, texts in text_batches(batches):
        keys, lengths = [], []
        for text in texts:
            hashed = hashes(words_of(text))
            short = 0 < len(hashed) < WINDOW
            keys.append((rolling(hashed, len(hashed)) if short else np.unique(
                winnowed(rolling(hashed, GRAM), WINDOW - GRAM + 1))).view(np.int64))
            lengths.append(len(hashed) if short else 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([t.decode() for t in texts]), pa.array(keys, pa.list_(pa.int64())), pa.array(lengths, pa.int32())],
            names=["item_text", "keys", "short"])


def document_keys(bit_map: np.ndarray, short_lengths: list[int]):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nulls, texts in text_batches(source):
            words = [words_of(text) for text in texts]
            hashed = hashes([w for x in words for w in x])
            ends = np.cumsum([len(x) for x in words])
            rows, keys, shorts = [], [], []
            # One pass over the texts together; runs of words that cross a border only add candidates.
            for length in [0, *short_lengths]:
                values = rolling(hashed, length) if length else winnowed(rolling(hashed, GRAM), WINDOW - GRAM + 1)
                slot = (values & np.uint64(MAP_BITS - 1)).astype(np.int64)
                known = np.flatnonzero(bit_map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                rows.append(np.searchsorted(ends, known, "right"))
                keys.append(values[known].view(np.int64))
                shorts.append(np.full(len(known), length, np.int32))
            row = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row], pa.int64(), mask=nulls[row]), pa.array(np.concatenate(keys)), pa.array(np.concatenate(shorts))],
                names=["doc_id", "key", "short"])

    return batches


def hit_words(words: list[bytes], items: list[tuple[str, list[bytes]]]) -> tuple[np.ndarray, set[str]]:
    """Marks of words inside occurrences of the items' windows, and ids of items that occur."""
    hit, found = np.zeros(len(words) + 1, np.int64), set()
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, item in items:
        size = min(len(item), WINDOW)
        for i in range(len(item) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(tuple(item[i:i + size]), set()).add(item_id)
    for size, known in windows.items():
        firsts = {w[0] for w in known}
        for i in range(len(words) - size + 1):
            if words[i] in firsts and (ids := known.get(tuple(words[i:i + size]))):
                hit[i] += 1
                hit[i + size] -= 1
                found |= ids
    return np.cumsum(hit)[:-1] > 0, found


def benchmark_words(items: list[dict] | None) -> list[tuple[str, list[bytes]]]:
    return [(item["item_id"], words_of(item["item_text"].encode())) for item in items or []]


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, items in zip(batch.column("text").to_pylist(), batch.column("items").to_pylist(), strict=True):
            words = words_of(text)
            marks, found = hit_words(words, benchmark_words(items))
            named = ",".join(sorted(x for x in found if x is not None))
            out.append((len(words), int(marks.sum()), len(found), hashlib.sha256(named.encode()).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])


def find_candidates(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (hit_id, items): documents that share a kept hash with benchmark items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), whole_text().alias("item_text")).distinct()
    keyed = map_batches(
        items.select(F.lit(0).cast("long").alias("doc_id"), F.col("item_text").cast("binary").alias("text")).distinct(),
        item_keys, "item_text string, keys array<long>, short int",
    ).select("item_text", "short", F.explode("keys").alias("key"))
    # At most MAP_BITS / 64 rows reach the driver, however many items there are.
    slot = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1))
    cells = keyed.groupBy(F.call_function("shiftright", slot, F.lit(6)).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toPandas()
    bit_map = np.zeros(MAP_BITS // 64, np.int64)
    bit_map[cells["cell"].to_numpy(int)] = cells["bits"].to_numpy(np.int64)
    short_lengths = sorted(r["short"] for r in keyed.select("short").where("short > 0").distinct().collect())
    return (
        map_batches(id_and_bytes(docs), document_keys(bit_map.view(np.uint8), short_lengths), "doc_id long, key long, short int")
        .distinct().join(keyed, ["key", "short"]).select("doc_id", "item_text").distinct()
        .join(items, "item_text")
        .groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: n_words, n_hit, n_items, items_sha256 and contaminated."""
    judged = id_and_bytes(docs).join(find_candidates(docs, benchmark), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "text", "items")
    return map_batches(judged, judge, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string").withColumn(
        "contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("doc").field("text")
            clean = [items is None or not hit_words(words_of((texts[i].as_py() or "").encode()), benchmark_words(items))[1]
                     for i, items in enumerate(batch.column("items").to_pylist())]
            yield batch.filter(pa.array(clean, pa.bool_())).select(["doc"])

    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("row_id"))
    judged = rows.join(find_candidates(docs, benchmark), F.col("row_id").eqNullSafe(F.col("hit_id")), "left").select("doc", "items")
    return map_batches(judged, keep, judged.select("doc").schema).select("doc.*")
