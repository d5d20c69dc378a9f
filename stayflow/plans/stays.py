"""The stay mart as one object: raw feeds to clean, paired, fact and rollups.

``StayMart`` holds the lazily built DataFrames of one run so every report
and dataset shares one logical plan per table. ``materialize`` writes the
tables that many reports scan (clean feeds, fact table) and rebinds them to
the written copies, cutting lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayflow.plans import clean, dashboard, mart, pairing, reports
from stayflow.session import join_path
from stayflow.sources import feeds, tables


class StayMart:
    def __init__(self, raw_intakes: DataFrame, raw_outcomes: DataFrame):
        self.raw_intakes = raw_intakes
        self.raw_outcomes = raw_outcomes

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> StayMart:
        return cls(feeds.read_intakes(spark, data_dir), feeds.read_outcomes(spark, data_dir))

    @property
    def spark(self) -> SparkSession:
        return self.raw_intakes.sparkSession

    def with_clean_written(self, folder: str) -> StayMart:
        """The same mart with its clean feeds written under ``folder``, so that each is cleaned once for all that read it."""
        written = StayMart(self.raw_intakes, self.raw_outcomes)
        for name in ("clean_intakes", "clean_outcomes"):
            written.__dict__[name] = tables.write_and_read(getattr(self, name), join_path(folder, name))
        return written

    # -- layers ---------------------------------------------------------
    @cached_property
    def clean_intakes(self) -> DataFrame:
        return clean.clean_intakes(self.raw_intakes)

    @cached_property
    def clean_outcomes(self) -> DataFrame:
        return clean.clean_outcomes(self.raw_outcomes)

    @cached_property
    def paired(self) -> DataFrame:
        return pairing.paired_animals(self.clean_intakes, self.clean_outcomes)

    @cached_property
    def stays(self) -> DataFrame:
        return pairing.pair_latest_stays(self.clean_intakes, self.clean_outcomes)

    @cached_property
    def fact(self) -> DataFrame:
        return mart.fact_animal(self.paired)

    def fact_with(self, *columns: str) -> DataFrame:
        """Fact rows carrying only ``columns`` (plus the key and the stay).

        The same animals and values as ``fact``; a report that reads a few
        fact columns shuffles only those through the pairing instead of
        every intake and outcome attribute.
        """
        if "fact" in self.__dict__:
            return self.fact
        wanted = ["animal_id", *columns, "length_of_stay_days"]
        paired = pairing.paired_animals(self.clean_intakes, self.clean_outcomes, wanted)
        fact = mart.fact_animal(paired)
        return fact.select(*[c for c in mart.FACT_COLUMNS if c in fact.columns and c in wanted])

    @cached_property
    def agg_monthly(self) -> DataFrame:
        return mart.agg_monthly_intake(self.clean_intakes)

    @cached_property
    def outcome_summary(self) -> DataFrame:
        return mart.agg_outcome_summary(self.fact)

    # -- named reports --------------------------------------------------
    def report_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """The named reports, each built when called, so that one that can't be planned leaves the others alone."""
        return {
            "monthly_intake_trend": lambda: reports.monthly_intake_trend(self.agg_monthly),
            "outcome_distribution": lambda: reports.outcome_distribution(self.outcome_summary),
            "los_by_intake_type": lambda: reports.los_by_intake_type(self.fact),
            "top_breeds_by_volume": lambda: reports.top_breeds_by_volume(self.fact),
            "dog_breed_adoption_rate": lambda: reports.dog_breed_adoption_rate(self.fact),
            "seasonal_intake": lambda: reports.seasonal_intake(self.fact),
            "live_outcome_rate_by_year": lambda: reports.live_outcome_rate_by_year(self.fact),
            "named_vs_unnamed": lambda: reports.named_vs_unnamed(self.fact),
        }

    def named_reports(self) -> dict[str, DataFrame]:
        return {name: build() for name, build in self.report_builders().items()}

    def dashboard_datasets(self, named: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        r = named if named is not None else self.named_reports()
        out: dict[str, DataFrame] = {}
        if "monthly_intake_trend" in r:
            out["intake_series"] = dashboard.intake_series(r["monthly_intake_trend"])
        if "outcome_distribution" in r:
            out["outcome_matrix"] = dashboard.outcome_matrix(r["outcome_distribution"])
        if "live_outcome_rate_by_year" in r:
            out["live_rate_vs_threshold"] = dashboard.live_rate_vs_threshold(r["live_outcome_rate_by_year"])
        if "top_breeds_by_volume" in r:
            out["top_dog_breeds"] = dashboard.top_dog_breeds(r["top_breeds_by_volume"])
        if "dog_breed_adoption_rate" in r:
            out["adoption_rate_bands"] = dashboard.adoption_rate_bands(r["dog_breed_adoption_rate"])
        if "los_by_intake_type" in r:
            out["los_matrix"] = dashboard.los_matrix(r["los_by_intake_type"])
        out["key_findings"] = dashboard.key_findings(self.spark, r)
        return out
