"""Follow a crawl's pages from offset to offset, in many tasks however long the crawl is.

A page that is full leads to the offset behind its last record. Which pages a crawl uses is
only known by following it from offset 0, since answers at other offsets may lie in between.
So that no task follows a whole crawl, offsets are cut into ranges:

1. inside each range, every page's chain is followed to where it leaves the range;
2. those leaps are joined with each other, which doubles their reach each time, and carry
   the crawl's start along: after k joins, the first 2^k ranges it enters are known;
3. each range is followed from where it was entered.

A crawl within one range needs no leaps and no joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.session import fresh_dir, ship_library
from stayflow.sources.tables import write_and_read

#: Offsets in a range, and so the most pages that one task follows.
SPAN = 1_000_000
#: Where a page leads that ends its crawl.
NOWHERE = -1

USED_SCHEMA = "crawl_id long, page_offset long, page_id long, n_records long, ended_by string, following long"
LEAP_SCHEMA = "crawl_id long, page_offset long, exit long"


def leaps(pages: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each page of a range leaves the range, if it does."""
    pages = pages.sort_values("page_offset", ascending=False)
    exits: dict[int, int] = {}
    for offset, following, end in zip(pages["page_offset"], pages["following"], pages["range_end"], strict=True):
        exits[offset] = following if following >= end else exits.get(following, NOWHERE)
    pages["exit"] = list(exits.values())
    return pages.loc[pages["exit"] != NOWHERE, ["crawl_id", "page_offset", "exit"]]


def followed(pages: pd.DataFrame) -> pd.DataFrame:
    """The pages of a range that are used when it is entered at ``entry``."""
    places = {offset: i for i, offset in enumerate(pages["page_offset"])}
    following, used, offset = pages["following"].tolist(), [], pages["entry"].iloc[0]
    while offset in places:
        used.append(places[offset])
        offset = following[used[-1]]
    return pages.iloc[used][[column.split()[0] for column in USED_SCHEMA.split(", ")]]


def used_pages(responses: DataFrame, max_records: int | None = None, span: int = SPAN) -> DataFrame:
    """The pages each crawl uses, with what ended it (``ended_by``, null before the last page).

    ``responses`` has one row per crawl and offset: crawl_id, page_offset, page_limit, page_id
    and n_records. A page with fewer records than its limit ends the crawl (``short`` or
    ``empty``), and so does the one that reaches ``max_records`` (``cap``). ``following`` is the
    offset a page leads to. A crawl without a page at offset 0 has no rows.
    """
    spark = responses.sparkSession
    ship_library(spark)

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, fresh_dir(spark, name))

    def end_of_range(offset: Column) -> Column:
        return offset - F.pmod(offset, F.lit(span)) + span

    end = F.col("page_offset") + F.col("n_records")
    ended = F.when(F.col("n_records") == 0, "empty").when(F.col("n_records") < F.col("page_limit"), "short")
    if max_records:
        ended = ended.when(end >= max_records, "cap")
    pages = written(
        responses.where("page_offset >= 0")
        .withColumn("ended_by", ended)
        .select("crawl_id", F.col("page_offset").cast("long"), "page_id", F.col("n_records").cast("long"), "ended_by",
                F.when(F.col("ended_by").isNull(), end).otherwise(NOWHERE).cast("long").alias("following"),
                end_of_range(F.col("page_offset").cast("long")).alias("range_end")), "crawl-pages")

    crossing = pages.where("following >= range_end")
    entrances = crossing.select("crawl_id", F.col("following").alias("page_offset"))
    entered = pages.where("page_offset = 0").select("crawl_id", "page_offset")
    hops = written(
        pages.join(crossing.select("crawl_id").distinct(), "crawl_id", "left_semi")
        .groupBy("crawl_id", "range_end").applyInPandas(leaps, LEAP_SCHEMA)
        .join(entrances.unionByName(entered), ["crawl_id", "page_offset"], "left_semi"), "crawl-leaps")
    while not hops.isEmpty():
        reached = entered.join(hops, ["crawl_id", "page_offset"]).select("crawl_id", F.col("exit").alias("page_offset"))
        entered = written(entered.unionByName(reached), "crawl-entrances")
        onward = hops.select("crawl_id", F.col("page_offset").alias("exit"), F.col("exit").alias("next_exit"))
        hops = written(hops.join(onward, ["crawl_id", "exit"]).select("crawl_id", "page_offset", F.col("next_exit").alias("exit")), "crawl-leaps")

    entries = entered.select("crawl_id", end_of_range(F.col("page_offset")).alias("range_end"), F.col("page_offset").alias("entry"))
    return written(pages.join(entries, ["crawl_id", "range_end"]).groupBy("crawl_id", "range_end").applyInPandas(followed, USED_SCHEMA), "used-pages")
