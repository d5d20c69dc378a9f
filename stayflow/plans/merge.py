"""Maintaining the fact table delivery by delivery instead of rebuilding it.

One table holds, per animal, its latest clean intake and its latest clean outcome, as the fact table stores
them, and the length of the stay that they give (the animal has a fact row unless that is negative or missing).
A delivery of new raw rows adds a new version of the animals for which it brings later records and leaves all other rows
as they are, so that it shuffles and writes what it brings, however large the table is. Which record is the latest doesn't depend
on the order in which records came, so deliveries may come late, twice or in any order: after each one the fact table
equals the full build over all deliveries so far.

The table is bucketed by animal, so looking up the newest versions and merging with them doesn't shuffle it. It lies
under the merger's folder; a session only registers it, under a name made from the folder.

New versions count once their delivery is recorded as applied. If an application is stopped after it wrote them
whole, the next one records it first; versions of one stopped earlier are never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayflow.functions.times import whole_days_between
from stayflow.plans import clean, mart
from stayflow.plans.pairing import PAIRED_OUTCOME_COLUMNS
from stayflow.plans.stays import StayMart
from stayflow.schemas import INTAKE_RAW, OUTCOME_RAW
from stayflow.session import join_path
from stayflow.streaming.common import append_batch, folder_names, read_appended

APPLIED = "application int, delivery long, attempt string"
CHANGES = "application int, delivery long, animal_id string, change string, outcome_category string, length_of_stay_days int"
OUTCOME_COLUMNS = tuple(c for c in mart.FACT_COLUMNS if c in PAIRED_OUTCOME_COLUMNS)
INTAKE_COLUMNS = tuple(c for c in mart.FACT_COLUMNS if c not in ("animal_id", "length_of_stay_days", *OUTCOME_COLUMNS))


def _records(rows: DataFrame, time: str, side: str, columns: tuple[str, ...]) -> DataFrame:
    """Clean rows as structs of what the fact table holds, which sort by time."""
    stored = mart.fact_rows(rows.where(F.col("animal_id").isNotNull()), ("animal_id", time, "source_seq", *columns))
    return stored.select("animal_id", F.struct(time, "source_seq", *columns).alias(side))


def _stay(intake: str, outcome: str) -> Column:
    return whole_days_between(f"{intake}.intake_datetime", f"{outcome}.outcome_datetime")


def _fact(intake: str, outcome: str, stay: str) -> Column:
    """The fact row that two records give, or null."""
    return F.when(F.col(stay) >= 0, F.struct(
        "animal_id", *(f"{intake}.{c}" for c in INTAKE_COLUMNS), *(f"{outcome}.{c}" for c in OUTCOME_COLUMNS),
        F.col(stay).alias("length_of_stay_days")))


class FactMerger:
    """The fact table under ``folder``. ``buckets`` must stay the same for a folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.animals, self.written, self.finished = (join_path(folder, name) for name in ("animals", "written", "applied"))
        self.table = f"fact_merge_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"

    def applied(self) -> DataFrame:
        """The applications so far and their deliveries; repeated ones are listed again."""
        return read_appended(self.spark, self.finished, APPLIED).select("application", "delivery")

    def changes(self) -> DataFrame:
        """Every fact row inserted, updated or deleted, by application."""
        if not folder_names(self.spark, self.animals):
            return self.spark.createDataFrame([], CHANGES)
        return self._versions().where(F.col("change").isNotNull()).withColumn("fact", _fact("intake", "outcome", "stay")).select(
            "application", "delivery", "animal_id", "change", "fact.outcome_category", "fact.length_of_stay_days")

    def current(self) -> DataFrame:
        """The fact table after the last application."""
        if not folder_names(self.spark, self.animals):
            return StayMart(*(self.spark.createDataFrame([], schema) for schema in (INTAKE_RAW, OUTCOME_RAW))).fact
        return self._newest().where(F.col("stay") >= 0).select(_fact("intake", "outcome", "stay").alias("fact")).select("fact.*")

    def apply(self, delivery: int, raw_intakes: DataFrame, raw_outcomes: DataFrame) -> bool:
        """Merge one delivery; returns False when it was already applied."""
        done = {r["application"]: r["delivery"] for r in self.applied().collect()}
        application = len(done) + 1
        stopped = read_appended(self.spark, self.written, APPLIED).where(F.col("application") == application).first()
        if stopped is not None:
            self._finish(*stopped)
            done[application] = stopped["delivery"]
            application += 1
        is_new = delivery not in done.values()
        attempt = uuid.uuid4().hex if is_new else None
        if is_new:
            new = _records(clean.clean_intakes(raw_intakes), "intake_datetime", "intake", INTAKE_COLUMNS).unionByName(
                _records(clean.clean_outcomes(raw_outcomes), "outcome_datetime", "outcome", OUTCOME_COLUMNS), allowMissingColumns=True)
            self._merged(new).select("*", F.lit(application).alias("application"), F.lit(delivery).cast("long").alias("delivery"),
                                     F.lit(attempt).alias("attempt")).write.insertInto(self.table)
            self._record(self.written, application, delivery, attempt)
        self._finish(application, delivery, attempt)
        return is_new

    def _merged(self, new: DataFrame) -> DataFrame:
        """The new versions of the animals that a delivery names, and how each one's fact row changes."""
        self._register(StructType.fromDDL(f"animal_id string, intake {new.schema['intake'].dataType.simpleString()}, "
                                          f"outcome {new.schema['outcome'].dataType.simpleString()}, stay int, change string, {APPLIED}"))
        # Dealt out as the table is, so that only the delivery is shuffled, once.
        latest = new.repartition(self.buckets, "animal_id").groupBy("animal_id").agg(
            F.max("intake").alias("new_intake"), F.max("outcome").alias("new_outcome"))
        old = self._newest().select("animal_id", F.col("intake").alias("old_intake"), F.col("outcome").alias("old_outcome"),
                                    F.col("stay").alias("old_stay"))
        # The delivery is the smaller side: hashing it spares sorting the table.
        both = latest.hint("shuffle_hash").join(old, "animal_id", "left").select(
            "*", F.greatest("old_intake", "new_intake").alias("intake"), F.greatest("old_outcome", "new_outcome").alias("outcome"))
        # A late delivery may bring an animal only records that are outdated already.
        outdated = F.col("intake").eqNullSafe(F.col("old_intake")) & F.col("outcome").eqNullSafe(F.col("old_outcome"))
        both = both.where(~outdated).withColumn("stay", _stay("intake", "outcome"))
        before, now = _fact("old_intake", "old_outcome", "old_stay"), _fact("intake", "outcome", "stay")
        change = (F.when(before.eqNullSafe(now), None).when(before.isNull(), "insert")
                  .when(now.isNull(), "delete").otherwise("update"))
        return both.select("animal_id", "intake", "outcome", "stay", change.alias("change"))

    def _register(self, schema: StructType) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
                       f"CLUSTERED BY (animal_id) INTO {self.buckets} BUCKETS LOCATION '{self.animals}'")

    def _versions(self) -> DataFrame:
        """All versions that finished applications wrote."""
        if not self.spark.catalog.tableExists(self.table):
            self._register(self.spark.read.parquet(self.animals).schema)
        attempts = read_appended(self.spark, self.finished, APPLIED).where(F.col("attempt").isNotNull()).collect()
        return self.spark.table(self.table).where(F.col("attempt").isin([r["attempt"] for r in attempts]))

    def _newest(self) -> DataFrame:
        """Each animal's newest version."""
        versions = self._versions()
        newest = versions.groupBy("animal_id").agg(F.max("application").alias("newest"))
        # Not "==": the application would become a second join key, by which the table isn't bucketed.
        return versions.join(newest.hint("shuffle_hash"), "animal_id").where(F.col("application") >= F.col("newest"))

    def _finish(self, application: int, delivery: int, attempt: str | None) -> None:
        """From now on the delivery counts as applied, and its versions are read."""
        self._record(self.finished, application, delivery, attempt)

    def _record(self, path: str, application: int, delivery: int, attempt: str | None) -> None:
        append_batch(self.spark.createDataFrame([(application, delivery, attempt)], APPLIED).coalesce(1), path, application)
