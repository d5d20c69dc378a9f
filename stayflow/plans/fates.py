"""What became of every raw record: in the fact table, or dropped by which step.

Records are reduced to id, time and position before anything is joined. Each animal's latest records of both feeds
come from one map-side-combined aggregate. The join back to the records leaves a placeholder id's
many records to the adaptive split of skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.text import null_if_token
from stayflow.functions.times import whole_days_between
from stayflow.plans.clean import with_parsed_time

FEEDS = ("intake", "outcome")


def raw_records(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per record of either feed; rows with equal ``source_seq`` are copies of one."""
    both = [df.select(F.lit(feed).alias("feed"), "source_seq", "animal_id", null_if_token("datetime").alias("datetime"))
            for feed, df in zip(FEEDS, (intakes, outcomes), strict=True)]
    timed = with_parsed_time(both[0].unionByName(both[1]), "event_time")
    return timed.groupBy("feed", "source_seq").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.struct("event_time", "animal_id")).alias("row")
    ).select("feed", "source_seq", "copies", "row.*", null_if_token("row.animal_id").alias("id"))


def record_fates(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """feed, source_seq, animal_id, copies, fate and related_seq of every raw record.

    ``related_seq`` names the record that replaced a superseded one, or the one it was paired with.
    """
    records = raw_records(intakes, outcomes)
    usable = records.where(F.col("event_time").isNotNull() & F.col("id").isNotNull())
    latest = usable.groupBy("id").agg(*[
        F.max(F.when(F.col("feed") == feed, F.struct("event_time", "source_seq"))).alias(feed) for feed in FEEDS])
    rows = records.join(latest, "id", "left")
    is_intake = F.col("feed") == "intake"
    own = F.when(is_intake, F.col("intake.source_seq")).otherwise(F.col("outcome.source_seq"))
    other = F.when(is_intake, F.col("outcome.source_seq")).otherwise(F.col("intake.source_seq"))
    fate = (F.when(F.col("event_time").isNull(), "invalid_time").when(F.col("id").isNull(), "no_id")
            .when(F.col("source_seq") != own, "superseded").when(other.isNull(), "no_partner")
            .when(whole_days_between("intake.event_time", "outcome.event_time") < 0, "negative_stay").otherwise("in_fact"))
    named = rows.select("feed", "source_seq", "animal_id", "copies", fate.alias("fate"), own.alias("own"), other.alias("other"))
    related = F.when(F.col("fate") == "superseded", F.col("own")).when(F.col("fate").isin("negative_stay", "in_fact"), F.col("other"))
    return named.select("feed", "source_seq", "animal_id", "copies", "fate", related.alias("related_seq"))
