"""Token-id files: Parquet list columns that can be read selectively.

Documents are put in ascending id order, encoded in tasks and written as one
row each: doc_id, n_tokens, the tokens before it in its file, and the ids as a
list column. Ids are dictionary-encoded, the other columns delta-encoded;
row groups and pages are kept small and carry indexes, so that a reader of
a few documents or of the counts alone skips the rest.

Defined results: a null text is an empty text and holds only the end id; null
document ids come first; rows that repeat an id all stay, side by side; an
empty table gives files without rows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.text import id_and_bytes, map_batches, saved, text_batches
from stayflow.session import fresh_dir

FILE_SCHEMA = "doc_id long, n_tokens long, before long, ids array<int>"
#: Writer settings: row groups of 32 MB, pages of 64 KB or 500 rows, delta encoding where no dictionary is used.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "500",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}
#: Words whose ids a worker keeps unless told otherwise; it starts afresh beyond that.
MOST_WORDS = 1_000_000
#: ASCII marks that may follow a word. Apostrophes are left out: tokenizers join them with letters.
MARKS = b".,;:!?)]}\"*#%&$"


@lru_cache(maxsize=2)
def tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def encode_whole(tool, texts: list[bytes]) -> list[np.ndarray]:
    encoded = tool.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
    return [np.array(x.ids, np.int32) for x in encoded]


def cuts_at_marks(tool) -> bool:
    """Whether a word's letters reach the tokenizer's model whole and in lower case, apart from marks after them."""
    if not tool.normalizer or not tool.pre_tokenizer:
        return False
    pieces = tool.pre_tokenizer.pre_tokenize_str(tool.normalizer.normalize_str("PlainWords" + MARKS.decode()))
    return [piece for piece, _ in pieces] == ["plainwords", MARKS.decode()]


def split_marks(word: bytes) -> tuple[bytes, bytes]:
    """A word's letters and the marks after them; a word of any other make stays whole.

    Lower-casing can turn a letter into one with an accent of its own, which would join the marks.
    """
    letters = word.rstrip(MARKS)
    if len(letters) < len(word) and letters.decode().lower().isalpha():
        return letters, word[len(letters):]
    return word, b""


class WordEncoder:
    """The same ids, for tokenizers that drop white space: each distinct word is encoded once."""

    def __init__(self, tool, most_words: int = MOST_WORDS):
        self.tool, self.cuts, self.known, self.most_words = tool, cuts_at_marks(tool), {}, most_words

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        known, out = self.known, []
        for text in texts:
            words = text.split()
            new = set(words).difference(known)
            if new:
                if len(known) + len(new) > self.most_words:
                    known.clear()
                    new = set(words)
                self.learn(new)
            out.append(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32))
        return out

    def learn(self, words: set[bytes]) -> None:
        """Add the ids of new words. Letters and closing marks are encoded once each, whatever words they make up."""
        known = self.known
        cut = {w: split_marks(w) if self.cuts else (w, b"") for w in words}
        new = list({piece for pieces in cut.values() for piece in pieces}.difference(known))
        known.update(zip(new, self.encode_pieces(new), strict=True))
        known.update({w: known[letters] + known[marks] for w, (letters, marks) in cut.items() if marks})

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids. ASCII letters go straight to the model where nothing else would change them."""
        direct = [self.cuts and p.isalpha() for p in pieces]
        others = [p.decode() for p, d in zip(pieces, direct, strict=True) if not d]
        rest = iter(self.tool.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.tool.model.tokenize
        return [array("i", [t.id for t in tokenize(p.lower().decode())] if d else next(rest).ids).tobytes()
                for p, d in zip(pieces, direct, strict=True)]


@lru_cache(maxsize=2)
def word_encoder(content: str, most_words: int) -> WordEncoder:
    return WordEncoder(tokenizer(content), most_words)


def encoder(content: str, end_id: int, by_word: bool, most_words: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looked up once a task: finding the kept tokenizer compares its whole file.
        encode = word_encoder(content, most_words).encode if by_word else partial(encode_whole, tokenizer(content))
        before = 0
        for ids, nulls, texts in text_batches(source, 1 << 22):
            tokens = [np.append(t, np.int32(end_id)) for t in encode(texts)]
            counts = np.array([len(t) for t in tokens], np.int64)
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64(), mask=nulls), pa.array(counts), pa.array(before + ends - counts), lists],
                names=["doc_id", "n_tokens", "before", "ids"])
            before += int(ends[-1])

    return batches


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, by_word: bool = False,
                      most_words: int = MOST_WORDS) -> None:
    """Encode whole texts and write them to ``path``, files and rows in ascending doc_id order.

    ``by_word`` is for tokenizers that drop white space and never join words. Each worker then keeps the ids of up
    to ``most_words`` words; fewer take less memory and more time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    ordered = id_and_bytes(docs)
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encoder(content, end_id, by_word, most_words), FILE_SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``: the ids of all documents before each one.

    Files follow each other by the number in their names. Where each begins is written as a
    small table, which Spark broadcasts if it fits.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_name"))
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = saved(rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        F.col("file").alias("in_file"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start")), "token-file-starts")
    return rows.join(files, F.col("file") == F.col("in_file")).select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, islice(ends, 1, None), strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files to the shared folder, read them back, and digest each document's ids."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file, by_word=True)
    return map_batches(read_token_files(spark, path), checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
