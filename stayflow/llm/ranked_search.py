"""Find the best documents for each of many texts: BM25-like scores, with pruning by vector length.

A document is a vector with one impact per term, a text to search for a vector of term weights, and a
score their product. Within each task documents are ordered by vector length and cut into
buckets. By the Cauchy-Schwarz inequality no score exceeds the product of both lengths, so a search leaves
a bucket, and all shorter ones, as soon as this product is below what its best documents already
reach. In the buckets that remain, the coordinates of the search's heaviest terms are read first; they and
the length of the rest give a closer bound for each document. What survives is scored exactly, in whole numbers.
A first round over the longest vectors alone gives every task a common bound to start from.

Only terms of the searches are kept in the vectors. Searches go in blocks of bounded size, so
their vocabulary fits each task, however many there are.

Defined results: null texts have no terms and find nothing, nor are they found or counted; searches that are equal in id
and text are one; different texts under one id are searched each by itself; documents that repeat
an id are ranked each by its own text; a document without an id comes last among equal scores; empty
tables give an empty result; other columns aren't read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stayflow.llm.decontaminate import words_of
from stayflow.llm.text import id_and_bytes, map_batches, saved, text_batches, whole_text

VECTORS = "doc_id long, n long, terms binary, counts binary"
FOUND = "search long, doc_id long, score long"
#: Cells of a bucket's table of documents by terms, documents ordered together, and heavy terms read first.
CELLS, TOGETHER, HEAVY = 1 << 22, 8192, 8
#: Bounds are rounded up by this much.
SLACK = 1 + 1e-9


def term_vectors(numbers: dict[bytes, int]):
    """Each document's size in terms, and which terms of the searches it holds how often."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nulls, texts in text_batches(source, 1 << 22):
            words = [words_of(text) for text in texts]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            terms = np.fromiter((numbers.get(w, -1) for own in words for w in own), np.int64, int(sizes.sum()))
            docs = np.repeat(np.arange(len(words)), sizes)
            known = terms >= 0
            pairs, counts = np.unique(docs[known] * len(numbers) + terms[known], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(words) + 1) * len(numbers))
            terms, counts = (pairs % max(1, len(numbers))).astype(np.int32), counts.astype(np.int32)
            full = np.flatnonzero(sizes)

            def cut(values: np.ndarray) -> pa.Array:
                return pa.array([values[cuts[d]:cuts[d + 1]].tobytes() for d in full], pa.binary())

            yield pa.RecordBatch.from_arrays([pa.array(ids[full], pa.int64(), mask=nulls[full]), pa.array(sizes[full]), cut(terms), cut(counts)],
                                             names=["doc_id", "n", "terms", "counts"])

    return batches


def carriers(n_terms: int):
    """In how many documents of the task each term occurs."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in source:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["term", "documents"])

    return batches


@dataclass
class Search:
    """Terms by falling weight, and the score that a document has to reach."""

    terms: np.ndarray
    weights: np.ndarray
    least: int = 1

    @property
    def length(self) -> float:
        return float(np.sqrt((self.weights.astype(float) ** 2).sum()))

    def bounds(self, impacts: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """No document scores more: its heavy terms' share, and what the rest of both vectors allows."""
        heavy = impacts[:, self.terms[:HEAVY]].astype(float)
        rest = np.sqrt(np.maximum(squares - (heavy**2).sum(axis=1), 0) + squares * 1e-12)
        return heavy @ self.weights[:HEAVY] + rest * np.sqrt((self.weights[HEAVY:].astype(float) ** 2).sum())


@dataclass
class Corpus:
    documents: int
    terms: int

    def weight(self, carriers: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * carriers + 1)))

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much each occurrence count adds in a document of ``n`` terms, per unit of weight."""
        size = 100 - 25 + 25 * n * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * size)


class Best:
    """The ``most`` best documents of one search so far; of equal ones the lower id, and ids before none."""

    def __init__(self, most: int, least: int) -> None:
        self.most, self.least = most, least
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, nulls: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            rows = np.concatenate([self.rows, np.stack([-scores, nulls, ids])[:, good]], axis=1)
            self.rows = rows[:, np.lexsort(rows[::-1])[:self.most]]
            if self.rows.shape[1] == self.most:
                self.least = max(self.least, -int(self.rows[0, -1]))


def best_documents(searches: list[Search], corpus: Corpus, n_terms: int, most: int, longest_only: bool):
    """Per search the best documents of the task; with ``longest_only`` those of each first bucket."""
    size = max(1, min(TOGETHER, CELLS // max(1, n_terms)))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most, search.least) for search in searches]
        lengths = np.array([search.length for search in searches])
        for whole in source:
            for start in range(0, len(whole), TOGETHER):
                batch = whole.slice(start, TOGETHER)
                ids, nulls = batch.column("doc_id").fill_null(0).to_numpy(), np.asarray(batch.column("doc_id").is_null()).astype(np.int64)
                terms, counts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32) for c in ("terms", "counts"))
                sizes = pa.compute.binary_length(batch.column("terms")).to_numpy().astype(np.int64) // 4
                docs = np.repeat(np.arange(len(batch)), sizes)
                impacts = corpus.impacts(batch.column("n").to_numpy()[docs], counts.astype(np.int64))
                squares = np.bincount(docs, impacts.astype(float) ** 2, len(batch))
                order = np.argsort(-squares, kind="stable")
                place = np.empty(len(batch), np.int64)
                place[order] = np.arange(len(batch))
                for first in range(0, size if longest_only else len(batch), size):
                    bucket = order[first:first + size]
                    reach = lengths * np.sqrt(squares[bucket[0]]) * SLACK
                    alive = np.flatnonzero(reach >= [b.least for b in best])
                    if not len(alive):
                        break
                    table = np.zeros((len(bucket), n_terms), np.int32)
                    inside = (place[docs] >= first) & (place[docs] < first + size)
                    table[place[docs[inside]] - first, terms[inside]] = impacts[inside]
                    for i in alive:
                        rows = np.flatnonzero(searches[i].bounds(table, squares[bucket]) * SLACK >= best[i].least)
                        if len(rows):
                            scores = table[rows[:, None], searches[i].terms].astype(np.int64) @ searches[i].weights
                            best[i].add(scores, nulls[bucket[rows]], ids[bucket[rows]])
        found = np.concatenate([np.zeros((3, 0), np.int64), *(b.rows for b in best)], axis=1)
        number = np.repeat(np.arange(len(best)), [b.rows.shape[1] for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(found[2], mask=found[1].astype(bool)), pa.array(-found[0])],
                                         names=["search", "doc_id", "score"])

    return batches


def ranked(found: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def search_block(docs: DataFrame, items: list[Row], item_type: StructField, most: int) -> DataFrame:
    """All documents against one block of texts."""
    spark, texts = docs.sparkSession, [Counter(words_of((item["text"] or "").encode())) for item in items]
    numbers = {term: i for i, term in enumerate(sorted({term for text in texts for term in text}))}
    vectors = saved(map_batches(id_and_bytes(docs), term_vectors(numbers), VECTORS), "term-vectors")
    size = vectors.agg(F.count("n").alias("documents"), F.sum("n").alias("terms")).first()
    corpus = Corpus(size["documents"], size["terms"] or 1)
    in_documents = map_batches(vectors.select("terms"), carriers(len(numbers)), "term long, documents long")
    weights = np.zeros(len(numbers), np.int64)
    for row in in_documents.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        weights[row["term"]] = corpus.weight(row["documents"])
    searches = []
    for text in texts:
        terms = np.array([numbers[term] for term in text], np.int64)
        own = weights[terms] * np.array([*text.values()], np.int64)
        order = np.argsort(-own, kind="stable")
        searches.append(Search(terms[order], own[order]))
    first = map_batches(vectors, best_documents(searches, corpus, len(numbers), most, True), FOUND)
    for row in ranked(first, most).where(F.col("rank") == most).collect():
        searches[row["search"]].least = row["score"]
    found = ranked(map_batches(vectors, best_documents(searches, corpus, len(numbers), most, False), FOUND), most)
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)],
                                  StructType([StructField("search", LongType()), StructField("item_id", item_type.dataType)]))
    return found.join(names, "search").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20, block_bytes: int = 1 << 20) -> DataFrame:
    """Each item's ``most`` best documents with a score above 0: item_id, rank, doc_id and score.

    Items are searched in blocks of about ``block_bytes`` of text.
    """
    wanted = items.select("item_id", whole_text().alias("text")).distinct()
    total = wanted.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = total // block_bytes + 1
    own_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [search_block(docs, wanted.where(own_block == i).collect(), items.schema["item_id"], most) for i in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
