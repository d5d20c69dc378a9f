"""Token files: exact ids after a round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayflow.llm.token_files import read_token_files, token_digests, write_token_files
from stayflow.session import fresh_dir

SCHEMA = "doc_id long, text string, ids string, start long"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def encoded(path, texts):
    from tokenizers import Tokenizer

    return [[*x.ids, 1] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def check(rows, got, path):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    start = 0
    got = sorted(got, key=lambda r: (r.start, r.n_tokens))
    want = sorted(((i, ids) for (i, _), ids in zip(rows, encoded(path, [t or "" for _, t in rows]))), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in want]
    crcs = {}
    for i, ids in want:
        crcs.setdefault(i, set()).add((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for r in got:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in crcs[r.doc_id]
        start += r.n_tokens


def test_odd_texts_round_trip(spark, vocabulary):
    rows = [(9, "It's \x1c\x85   café, 12　<|endoftext|>x  '́s"), (3, None), (4, " \n"), (1, "ab " * 30000),
            (None, "null id"), (7, "twice"), (7, "twice"), (7, "same id"), (2, "İstanbul ﬁne \U0001f600!?"), (5, "a" * 3000),
            (6, "Plain, plain! café... Café, İ, ß$$ 中文。 x'. don't, 3. ª*** .,;")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    check(rows, token_digests(df, vocabulary).collect(), vocabulary)


def test_stored_documents(spark, odd, vocabulary):
    df = spark.read.parquet(f"{odd}/documents.parquet")
    check([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()], token_digests(df, vocabulary).collect(), vocabulary)


def test_files_have_small_indexed_pages_and_dictionary_ids(spark, vocabulary):
    df = spark.createDataFrame([(i, "some words here " * 50) for i in range(2000)], "doc_id long, text string")
    path = fresh_dir(spark, "tokens")
    write_token_files(df, path, vocabulary)
    rows = read_token_files(spark, path)
    assert rows.where("doc_id = 77").first().ids[-1] == 1 and rows.count() == 2000
    file = next(os.path.join(path.removeprefix("file:"), f) for f in os.listdir(path.removeprefix("file:")) if f.endswith(".parquet"))
    group = pq.ParquetFile(file).metadata.row_group(0)
    encodings = {group.column(i).path_in_schema: group.column(i).encodings for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in encodings["ids.list.element"] and "DELTA_BINARY_PACKED" in encodings["doc_id"]
    assert group.column(0).has_offset_index


def test_files_follow_each_other_by_number(spark, scratch):
    for number, doc in ((99_999, 1), (100_000, 2), (100_001, 3)):
        table = pa.table({"doc_id": [doc], "n_tokens": [doc * 10], "before": [0], "ids": pa.array([[5, 1]], pa.list_(pa.int32()))})
        pq.write_table(table, f"{scratch}/part-{number:05d}-c000.parquet")
    assert {r.doc_id: r.start for r in read_token_files(spark, scratch).collect()} == {1: 0, 2: 10, 3: 30}


def test_empty_table(spark, vocabulary):
    assert token_digests(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
