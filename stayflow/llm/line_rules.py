"""Quality rules over documents and over the lines that documents share.

Everything here is a Spark expression: texts never leave the JVM.

Per document the rules count words, symbols, repeated lines and words in
repeated three-word windows. Across documents they find lines that too many
documents of one host carry (menus, notices, templates): normalised lines are
hashed, distinct documents are counted per host and line, lines above one
limit for all hosts are removed, and documents left with too few words are rejected.

Defined results: a null text is an empty text and fails; a null host is a host
of its own; rows that repeat an id count as one document of their host, and
each row gets its own verdict; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import SPACES, whole_text, word_array

SYMBOLS = r"[#*$%&|<>]+"
HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_window_words(words: Column, n_words: Column, keys: Column, bits: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``.

    ``keys`` holds a sorted number per window: hash above, position below.
    Equal windows are neighbours in it, so one pass finds them; their words are
    compared too, so that a hash collision counts for nothing.
    """
    def place(key: Column) -> Column:
        return key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

    def same(key: Column, other: Column) -> Column:
        return (F.call_function("shiftright", key, bits) == F.call_function("shiftright", other, bits)) & (
            F.slice(words, place(key), 3) == F.slice(words, place(other), 3))

    repeated = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
    starts = F.sort_array(F.transform(repeated, place))
    # Each start adds the words of its window that earlier windows did not cover.
    counted = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, start: F.struct(
            (start + 3).alias("end"),
            (seen["n"] + start + 3 - F.greatest(seen["end"], start)).alias("n")),
    )
    return counted["n"]


def window_keys(words: Column, n_words: Column, bits: Column) -> Column:
    def key(i: Column) -> Column:
        hashed = F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))
        return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

    none = F.array().cast("array<bigint>")
    return F.when(n_words < 3, none).otherwise(
        F.sort_array(F.transform(F.sequence(F.lit(1), F.greatest(n_words - 2, F.lit(1))), key)))


def document_counts(docs: DataFrame) -> DataFrame:
    """Words, characters, symbols, repeated lines and repeated-window words of each row."""
    counted = (
        docs.select("doc_id", "source", whole_text().alias("text"))
        .withColumn("words", word_array(F.col("text")))
        .withColumn("n", F.size("words"))
        .withColumn("bits", F.length(F.bin("n")))
        .withColumn("keys", window_keys(F.col("words"), F.col("n"), F.col("bits")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD)))
    )
    return counted.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("n"), F.col("keys"), F.col("bits")).alias("n_repeat_words"),
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its hash without case and spacing, and its words."""
    line = word_array(F.lower("line"))
    return (
        docs.select("doc_id", "source", whole_text().alias("text"))
        .select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                F.explode(F.split("text", "\n")).alias("line"))
        .where(F.col("line").rlike(HAS_WORD))
        .withColumn("line_words", line)
        .select("doc_id", "source", "text_key", F.xxhash64("line_words").alias("line_key"),
                F.size("line_words").alias("line_size"))
    )


def frequent_lines(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """Lines that more than ``min_docs`` different documents of a host carry; copies of one text count once.

    Two documents may share a line because one quotes or copies the other; a third makes it
    part of the host. The number is the same for all hosts, so small ones lose their
    notices too and large ones keep none.
    """
    return (
        document_lines(docs).select("source", "line_key", "text_key").distinct()
        .groupBy("source", "line_key").agg(F.count(F.lit(1)).alias("line_docs"))
        .where(F.col("line_docs") > min_docs)
    )


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_docs: int = 2) -> DataFrame:
    """Counts and verdict per document row.

    ``base_failed``: too short, or mostly repeated windows. ``kept``: not
    failed, and at least ``min_words`` words remain without frequent lines.
    """
    frequent = frequent_lines(docs, min_docs).select(
        F.col("source").alias("host"), F.col("line_key").alias("frequent_key"))
    removed = (
        document_lines(docs)
        .join(frequent, F.col("source").eqNullSafe(F.col("host")) & (F.col("line_key") == F.col("frequent_key")))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("source").alias("hit_source"),
                 F.col("text_key").alias("hit_key"))
        .agg(F.sum("line_size").alias("removed"))
    )
    # Rows that are copies in every column add up in ``removed``; this undoes it.
    counts = document_counts(docs)
    copies = (
        docs.groupBy("doc_id", "source", F.xxhash64(whole_text()).alias("text_key")).count().where("count > 1")
        .select(F.col("doc_id").alias("copy_id"), F.col("source").alias("copy_source"),
                F.col("text_key").alias("copy_key"), F.col("count").alias("copies"))
    )
    removed = removed.join(
        copies, F.col("hit_id").eqNullSafe(F.col("copy_id")) & F.col("hit_source").eqNullSafe(F.col("copy_source"))
        & (F.col("hit_key") == F.col("copy_key")), "left",
    ).select("hit_id", "hit_source", "hit_key", (F.col("removed") / F.coalesce("copies", F.lit(1))).alias("removed"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce(F.col("removed").cast("long"), F.lit(0))
    return (
        counts.join(removed, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                    & F.col("source").eqNullSafe(F.col("hit_source"))
                    & (F.col("text_key") == F.col("hit_key")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("n_words_left", left)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("n_words_left") >= min_words)).alias("kept"), "n_words_left")
    )


def remove_frequent_lines(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """The documents with frequent lines cut out of their texts."""
    frequent = frequent_lines(docs, min_docs).select(
        F.col("source").alias("host"), F.col("line_key").alias("frequent_key"))
    found = (
        document_lines(docs)
        .join(frequent, F.col("source").eqNullSafe(F.col("host")) & (F.col("line_key") == F.col("frequent_key")))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.collect_set("line_key").alias("hit_lines"))
    )
    # Each row travels as one struct, so its columns can't clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("row_id"), whole_text().alias("whole"))
    joined = rows.join(found, F.col("row_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("whole") == F.col("hit_key")), "left")
    kept = F.filter(F.split("whole", "\n"), lambda line: ~F.array_contains("hit_lines", F.xxhash64(word_array(F.lower(line)))))
    text = F.when(F.col("hit_lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
