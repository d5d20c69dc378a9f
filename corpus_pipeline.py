"""From raw documents to token files: the corpus pipeline.

Toxic documents go, of near-duplicates one stays, documents with benchmark passages
go, sources are mixed to their target weights, and the mix is written as token ids.
Every stage reads what the one before it wrote, so a lost executor or a restart costs
one stage at most. All but the last return the columns of ``documents``.

Null texts count as empty; repeated rows and null ids are handled as each stage's
operator says; an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.llm.decontaminate import remove_contaminated
from stayflow.llm.mixing import mix_sources
from stayflow.llm.queries import vocabulary_file
from stayflow.llm.simhash import keep_one_of_each
from stayflow.llm.text import saved, table
from stayflow.llm.token_files import read_token_files, write_token_files
from stayflow.llm.toxicity import remove_toxic
from stayflow.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_toxic(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "token-files")
    # Workers still hold memory from the stages before, so they keep fewer words than they could.
    write_token_files(docs, path, vocabulary_file(), by_word=True, most_words=100_000)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token rows (doc_id, start, n_tokens, ids)."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
