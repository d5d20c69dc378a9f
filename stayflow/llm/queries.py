"""One entry function per corpus job, taking (spark, data_dir).

``data_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.context_tree import score_texts
from stayflow.llm.decontaminate import find_contamination
from stayflow.llm.line_rules import judge_documents
from stayflow.llm.mixing import plan_mix
from stayflow.llm.quality_model import score_quality
from stayflow.llm.ranked_search import search_documents
from stayflow.llm.repeats import remove_repeats
from stayflow.llm.simhash import near_duplicates
from stayflow.llm.text import table
from stayflow.llm.token_files import token_digests
from stayflow.llm.toxicity import score_toxicity
from stayflow.llm.url_rules import judge_urls
from stayflow.llm.whitening import whiten

VOCABULARY = "word_bpe_49k.json"
#: Sites whose pages are always taken or never, whatever their addresses say.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's file, in ``folder`` or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return plan_mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, what repeated passages cost it, and a digest of what stays."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules per document."""
    return judge_documents(table(spark, data_dir, "documents"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, count and checksum of each document's ids, from written token files."""
    return token_digests(table(spark, data_dir, "documents"), vocabulary_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality per document."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of toxicity per document."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under the context tree and under word frequencies."""
    return score_texts(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take, by site rules and by the words of their addresses."""
    return judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the four leading principal components, scaled to variance 1."""
    return whiten(table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
