"""Mix sources to target weights, in blocks dealt out by a splitting tree.

Every source's documents are put in a random order by hashing, and that order
is cut into blocks. Whole passes over a source take all its blocks; the last,
partial pass takes blocks from the front, and fills the last one document by
document, so that the words taken come within a few words of the target.

The taken blocks are dealt to output shards by a splitting tree: the shards
are halved again and again, and at each split a multivariate hypergeometric
draw says how many of each source's blocks go to the left half. So each shard
holds a random sample of the whole mix, without any shard or source being
sorted or held whole. A shard's documents are dealt to slices and ordered there
by another hash; a slice is what one task sorts.

A source has at most 2**16 blocks, so what the driver handles (one row per
source, one per block) doesn't grow with the number of documents. What it decides is
written as small tables. Spark knows the size of those and broadcasts them where
they fit, so whole documents are shuffled once, to their slices.

Defined results: a null text has size 0; a null source is a source of its own,
last in order; rows that are equal in id, source and text get the same
decision; documents without words are taken whenever their block is; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import saved, whole_text, word_array
from stayflow.session import ship_library

WEIGHTS = (5, 2, 1)
MOST_BLOCK_BITS = 16
#: Words of the mix in a shard, and in the slice of a shard that one task puts in order.
SHARD_WORDS, SLICE_WORDS = 50_000_000, 2_000_000


def targets(sizes: Sequence[int], weights: Sequence[float], most_passes: int = 3) -> list[float]:
    """Share the sum of sizes by weight, none above ``most_passes`` times its size."""
    left, open_sources, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_sources:
        per_weight = left / sum(weights[i] for i in open_sources)
        above = {i for i in open_sources if per_weight * weights[i] > most_passes * sizes[i]}
        for i in above or open_sources:
            out[i] = float(most_passes * sizes[i]) if above else per_weight * weights[i]
        if not above:
            break
        left -= sum(out[i] for i in above)
        open_sources -= above
    return out


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, as an array (shards, sources)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([deal(drawn, left, rng), deal(quotas - drawn, shards - left, rng)])


def fill(frame: pd.DataFrame) -> pd.DataFrame:
    """Of one block's documents, those that fill what is left of the target."""
    frame = frame.sort_values(["size", "place"], ascending=[False, True])
    left, taken = float(frame["open_words"].iloc[0]), []
    for size, n in zip(frame["size"], frame["rows"], strict=True):
        fits = size * n <= left
        taken.append(fits)
        left -= size * n * fits
    frame = frame.assign(extra=taken)
    # The smallest document left may overshoot if that comes nearer to the target.
    rest = frame[~frame["extra"] & (frame["size"] > 0)]
    if len(rest) and rest["size"].iloc[-1] * rest["rows"].iloc[-1] - left < left:
        frame.loc[rest.index[-1], "extra"] = True
    return frame.loc[frame["extra"], ["source_no", "place"]]


def place_of(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64("doc_id", "source", whole_text(), F.lit(seed))


def in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``place``, joined to their source's entry, with the block they are in."""
    # The leading bits of a document's place in the random order name its block.
    block = F.call_function("shiftright", F.call_function("shiftrightunsigned", "place", F.lit(1)), 63 - F.col("bits"))
    return rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", block.cast("int"))


@dataclass
class Mix:
    """What is taken: the sources, their blocks, and the documents chosen in blocks taken in part."""

    sources: DataFrame
    blocks: DataFrame
    extra: DataFrame

    def taken(self, rows: DataFrame) -> DataFrame:
        """Rows with ``source`` and ``place``, with their number of ``copies`` and the copies' ``shards``."""
        copies = F.col("block_copies") + F.when(F.col("extra_place").isNotNull(), 1).otherwise(0)
        return (
            in_blocks(rows, self.sources)
            .join(self.blocks, (F.col("source_no") == F.col("block_source")) & (F.col("block") == F.col("block_no")))
            .join(self.extra, (F.col("source_no") == F.col("extra_source")) & (F.col("place") == F.col("extra_place")), "left")
            .withColumn("copies", copies)
            .withColumn("shards", F.slice("block_shards", F.lit(1), F.col("copies")))
        )


def decide(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = 3,
           block_words: int = 65_536, shard_words: int = SHARD_WORDS, seed: int = 7) -> Mix:
    """Choose blocks, and documents of open blocks, from each document's source, size and place."""
    spark = sized.sparkSession
    per_source = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(per_source, key=lambda s: (s is None, s))
    sizes = [per_source[s] for s in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], most_passes)
    passes = [min(most_passes, int(t // n)) if n else 0 for t, n in zip(wanted, sizes, strict=True)]
    bits = [min(MOST_BLOCK_BITS, max(0, math.ceil(math.log2(max(1, n) / block_words)))) for n in sizes]
    source_rows = saved(spark.createDataFrame(
        [(i, s, sizes[i], float(wanted[i]), bits[i]) for i, s in enumerate(sources)],
        "source_no int, name string, source_size long, target double, bits int").coalesce(1), "mix-sources")
    placed = in_blocks(sized, source_rows)
    blocks = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words")).toPandas()
    blocks = blocks.sort_values(["source_no", "block"], ignore_index=True)
    ends = blocks.groupby("source_no")["words"].cumsum()
    part = np.array([wanted[i] - passes[i] * sizes[i] for i in range(len(sources))])[blocks["source_no"].astype(int)] \
        if len(blocks) else np.zeros(0)
    whole = (ends <= part) & (part > 0)
    open_words = part - (ends - blocks["words"])
    blocks["open_words"] = np.where(~whole & (open_words > 0), open_words, 0.0)
    blocks["copies"] = np.array(passes, int)[blocks["source_no"].astype(int)] if len(blocks) else 0
    blocks["draws"] = blocks["copies"] + (whole | (blocks["open_words"] > 0))
    blocks["copies"] += whole
    blocks["shards"] = shards_of(blocks, len(sources), max(1, round(sum(wanted) / shard_words)), seed)
    block_rows = saved(spark.createDataFrame(
        list(blocks[["source_no", "block", "copies", "open_words", "shards"]].itertuples(index=False, name=None)),
        "block_source int, block_no int, block_copies int, open_words double, block_shards array<int>").coalesce(1), "mix-blocks")
    ship_library(spark)
    extra = (
        placed.join(block_rows.where("open_words > 0"), (F.col("source_no") == F.col("block_source")) & (F.col("block") == F.col("block_no")))
        .groupBy("source_no", "place", "size", "open_words").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("source_no").applyInPandas(fill, "source_no int, place long")
        .select(F.col("source_no").alias("extra_source"), F.col("place").alias("extra_place"))
    )
    return Mix(source_rows, block_rows, saved(extra.coalesce(1), "mix-extra"))


def sizes_of(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's id, source, number of words and place in the random order, as a table."""
    size = F.size(word_array(whole_text())).cast("long")
    return saved(docs.select("doc_id", "source", size.alias("size"), place_of(seed).alias("place")), "mix-sizes")


def plan_mix(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """Which documents the mix takes, how often, and into which shards.

    Returns a row per document row: doc_id, size, source_size, target, taken,
    shards (one entry per copy) and place (its place in the random order).
    ``options`` are those of ``decide``; its ``weights`` repeat over the sources
    in code-point order.
    """
    sized = sizes_of(docs, seed)
    return decide(sized, seed=seed, **options).taken(sized).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards", "place")


def shards_of(blocks: pd.DataFrame, n_sources: int, n_shards: int, seed: int) -> list[list[int]]:
    """The shard of every draw of every block: disjoint runs of each source's blocks, pass after pass."""
    quotas = np.zeros(n_sources, np.int64)
    np.add.at(quotas, blocks["source_no"].to_numpy(int), blocks["draws"].to_numpy(int))
    dealt = deal(quotas, n_shards, np.random.default_rng(seed))
    out: list[list[int]] = [[] for _ in range(len(blocks))]
    for source in range(n_sources):
        shard = np.repeat(np.arange(n_shards), dealt[:, source])
        rows = np.flatnonzero(blocks["source_no"].to_numpy(int) == source)
        draws = blocks["draws"].to_numpy(int)[rows]
        at = 0
        for turn in range(int(draws.max(initial=0))):
            for row in rows[draws > turn]:
                out[row].append(int(shard[at]))
                at += 1
    return out


def mix_sources(docs: DataFrame, shard_words: int = SHARD_WORDS, slice_words: int = SLICE_WORDS, seed: int = 7, **options) -> DataFrame:
    """The mixed documents: every copy as a row, in one of its shard's slices and in random order there."""
    mix = decide(sizes_of(docs, seed), shard_words=shard_words, seed=seed, **options)
    slices = math.ceil(shard_words / slice_words)
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "source", place_of(seed).alias("place"))
    order = F.xxhash64("place", "copy")
    return (
        mix.taken(keyed)
        .select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
        .select("doc", "shard", order.alias("order"), F.pmod(order, F.lit(slices)).alias("slice"))
        .repartition("shard", "slice")
        .sortWithinPartitions("shard", "slice", "order")
        .select("doc.*")
    )
