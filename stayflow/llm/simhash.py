"""SimHash near-duplicates: fingerprints linked through shared blocks.

A document's fingerprint holds, per bit, the majority over the hashes of its
three-word shingles. Fingerprints that differ in at most ``max_bits`` bits are
linked. The 64 bits are cut into ``max_bits + 4`` blocks: whichever bits
differ, all but ``max_bits`` blocks agree, so each linked pair meets under some
choice of blocks to leave out. There the Hamming distance is verified.

Only distinct fingerprints are compared, so exact copies cost nothing, and a
group that agrees in its blocks hands on one link per member rather than all
pairs. It has at most 2**22 members (the bits left out), which bounds its memory.

Defined results: null and wordless texts have fingerprint zero and are linked to each
other; a component's id is the least document id in it, null only if all are;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.components import connected_components
from stayflow.llm.text import ASCII_LOWER, id_and_bytes, map_batches, saved, text_batches, whole_text

SEED = 42
#: Larger groups are searched by flipping bits instead of comparing all their members.
PAIRWISE = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    pieces = [joined[a:b] for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)]
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
    ones = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(pieces), bitorder="little").view(np.uint64)[0])


def fingerprinter(shingle: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nulls, texts in text_batches(source):
            prints = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
            # The same number as Spark's xxhash64 of the text.
            keys = np.array([xxhash.xxh64_intdigest(text, SEED) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64(), mask=nulls), pa.array(keys.view(np.int64)), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_key", "fp"])

    return batches


def block_masks(max_bits: int) -> list[int]:
    """Masks of the bits that stay when ``max_bits`` of the blocks are left out."""
    edges = np.linspace(0, 64, max_bits + 5).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [reduce(int.__or__, kept) for kept in combinations(blocks, len(blocks) - max_bits)]


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of distinct fingerprints within ``max_bits`` bits of each other."""
    if len(prints) <= PAIRWISE:
        return np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits)
    prints, order = np.sort(prints), np.argsort(prints)
    varying = int(np.bitwise_or.reduce(prints) ^ np.bitwise_and.reduce(prints))
    bits = [1 << b for b in range(64) if varying >> b & 1]
    found = []
    for n in range(1, max_bits + 1):
        for flipped in combinations(bits, n):
            other = prints ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            hit = np.flatnonzero(prints[at] == other)
            found.append((order[hit], order[at[hit]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def linker(max_bits: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            lists = batch.column("prints")
            values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            out: list[np.ndarray] = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                prints = values[a:b]
                if b - a == 2:
                    if int(prints[0] ^ prints[1]).bit_count() <= max_bits:
                        out.append(prints)
                    continue
                left, right = close_pairs(prints, max_bits)
                labels = np.arange(b - a)
                while True:  # each member takes the least label among its links
                    new = labels.copy()
                    np.minimum.at(new, left, labels[right])
                    new = new[new]
                    if (new == labels).all():
                        break
                    labels = new
                tied = np.flatnonzero(labels != np.arange(b - a))
                out.append(np.stack([prints[tied], prints[labels[tied]]], axis=1).ravel())
            pairs = np.concatenate([np.zeros(0, np.uint64), *out]).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return batches


def linked_documents(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document row: doc_id, text_key, fp, the component it belongs to and that component's least id."""
    prints = saved(map_batches(id_and_bytes(docs), fingerprinter(shingle), "doc_id long, text_key long, fp long"), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keyed = firsts.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "key"))
    groups = keyed.groupBy("choice", "key").agg(F.collect_list("fp").alias("prints")).where(F.size("prints") > 1)
    links = map_batches(groups.select("prints"), linker(max_bits), "a long, b long")
    tied = connected_components(links)
    labelled = firsts.join(tied, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("print"), "first_id", F.coalesce("component", "fp").alias("component"))
    names = labelled.groupBy(F.col("component").alias("named")).agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(names, F.col("component") == F.col("named")).select("print", "component", "component_id")
    return prints.join(of_print, F.col("fp") == F.col("print")).drop("print")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document row: doc_id, fingerprint (hex) and component_id."""
    return linked_documents(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates: of each component, the one with the least id stays.

    Documents without an id come after all others, and a hash of the text decides between
    equal ids. So each component keeps exactly one row, whatever its ids are.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = linked_documents(docs, **options).groupBy("component").agg(F.min(place).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key"))
    # Each row travels as one struct, so its columns can't clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64(whole_text()).alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_key") == F.col("kept_key"))
    return rows.join(kept, same).dropDuplicates(["kept_id", "kept_key"]).select("doc.*")
