"""Whole-run jobs: the report suite and the full refresh.

Both materialize the tables many readers scan (clean feeds, paired table,
fact table) once, as Parquet under an output folder, and re-read them, so
every report scans a written table instead of recomputing the chain, and a
lost executor costs a re-read instead of a recomputation from the raw
feeds. Every output is replaced whole; nothing is ever appended, so a rerun
after a stop part-way leaves the same datasets.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.plans import clean, mart, pairing
from stayflow.plans.stays import StayMart
from stayflow.session import join_path
from stayflow.sources import tables

LOG = logging.getLogger(__name__)
COUNTS = "feed string, raw_rows long, kept_rows long, dropped_rows long"

# The eight named reports, in the order they are run and exported.
NAMED_REPORTS = (
    "monthly_intake_trend", "outcome_distribution", "los_by_intake_type", "top_breeds_by_volume",
    "dog_breed_adoption_rate", "seasonal_intake", "live_outcome_rate_by_year", "named_vs_unnamed",
)

# Each report's export order (its rows' order in the exported file); a
# leading "-" marks a descending key.
REPORT_ORDER = {
    "monthly_intake_trend": ["year", "month", "animal_type"],
    "outcome_distribution": ["animal_type", "-outcome_count", "outcome_category"],
    "los_by_intake_type": ["-avg_los_days", "intake_type", "animal_type"],
    "top_breeds_by_volume": ["-total_intakes", "primary_breed", "animal_type"],
    "dog_breed_adoption_rate": ["-adoption_rate_pct", "primary_breed"],
    "seasonal_intake": ["intake_month", "animal_type", "intake_season"],
    "live_outcome_rate_by_year": ["year", "animal_type"],
    "named_vs_unnamed": ["has_name", "-count", "outcome_category"],
}


@dataclass
class SuiteResult:
    rows: dict[str, int | None] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)


def _order(name: str):
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in REPORT_ORDER.get(name, [])]


def run_reports(reports: dict[str, Callable[[], DataFrame]], export_dir: str) -> SuiteResult:
    """Build, evaluate and export each report; a failing one is recorded and skipped.

    The guard covers planning as well as the actions, and errors are logged with their report.
    """
    result = SuiteResult()
    for name in NAMED_REPORTS:
        try:
            df = reports[name]()
            path = tables.export_report(df, export_dir, name, _order(name))
            count = df.sparkSession.read.option("header", "true").option("multiLine", "true").csv(path).count()
            result.rows[name] = count
            result.files[name] = path
        except Exception as exc:
            result.rows[name] = None
            result.errors[name] = f"{type(exc).__name__}: {exc}"
            LOG.error("report %s failed: %s", name, result.errors[name])
    return result


def suite_table(spark: SparkSession, result: SuiteResult) -> DataFrame:
    data = [(name, name not in result.errors, result.rows.get(name)) for name in NAMED_REPORTS]
    return spark.createDataFrame(data, "report string, ok boolean, rows bigint")


def write_clean(raw: DataFrame, cleaner: Callable[[DataFrame], DataFrame], name: str,
                path: str) -> tuple[DataFrame, clean.CleanCounts]:
    """Clean a feed into a table at ``path``; raw, kept and dropped rows are counted on the way, into ``<path>_counts``."""
    df, raw_obs, kept_obs = clean.observed_clean(raw, cleaner, name)
    written = tables.write_and_read(df, path)
    counts = clean.counts_of(raw_obs, kept_obs)
    raw.sparkSession.createDataFrame([(name, counts.raw, counts.kept, counts.dropped)], COUNTS).write.mode("overwrite").parquet(f"{path}_counts")
    LOG.info("%s: %d raw, %d kept, %d dropped", name, counts.raw, counts.kept, counts.dropped)
    return written, counts


def materialized_mart(stays: StayMart, folder: str) -> StayMart:
    """A mart whose clean feeds, paired table and fact table are written under ``folder``.

    The counts of the cleaning are kept on the returned mart as ``clean_counts``.
    """
    written = StayMart(stays.raw_intakes, stays.raw_outcomes)
    written.clean_counts = {}
    for name, raw, cleaner in (("clean_intakes", stays.raw_intakes, clean.clean_intakes),
                               ("clean_outcomes", stays.raw_outcomes, clean.clean_outcomes)):
        written.__dict__[name], written.clean_counts[name] = write_clean(raw, cleaner, name, join_path(folder, name))
    written.__dict__["paired"] = tables.write_and_read(
        pairing.paired_animals(written.clean_intakes, written.clean_outcomes), join_path(folder, "paired"))
    written.__dict__["fact"] = tables.write_and_read(
        mart.fact_animal(written.paired), join_path(folder, "fact_animal"))
    return written


def report_suite(spark: SparkSession, stays: StayMart, out_dir: str) -> DataFrame:
    """Run the eight named reports over a materialized mart and export them."""
    written = materialized_mart(stays, join_path(out_dir, "mart"))
    result = run_reports(written.report_builders(), join_path(out_dir, "reports"))
    write_errors(spark, result, out_dir)
    return suite_table(spark, result)


def write_errors(spark: SparkSession, result: SuiteResult, out_dir: str) -> None:
    """Replace the list of failed reports and their errors; no rows if all succeeded."""
    errors = spark.createDataFrame(sorted(result.errors.items()), "report string, error string")
    errors.write.mode("overwrite").parquet(join_path(out_dir, "report_errors"))


DIMENSION_DDL = {
    "dim_animal_type": "animal_type_id INT, animal_type STRING",
    "dim_breed": "breed_id INT, primary_breed STRING",
    "dim_outcome_category": "outcome_category_id INT, outcome_category STRING, is_live_outcome INT",
}


def database_name(out_dir: str) -> str:
    return "stayflow_" + re.sub(r"[^0-9a-zA-Z]", "_", out_dir.rstrip("/").split("/")[-1]).lower()


def full_refresh(spark: SparkSession, stays: StayMart, out_dir: str) -> DataFrame:
    """Run the whole batch job as one full refresh; one row per produced dataset."""
    counts: dict[str, int] = {}

    def count_written(name: str, df: DataFrame) -> None:
        counts[name] = df.count()

    written = materialized_mart(stays, join_path(out_dir, "stage"))
    count_written("clean_intakes", written.clean_intakes)
    count_written("clean_outcomes", written.clean_outcomes)
    count_written("pair_latest_stays", written.paired)

    database = database_name(out_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{join_path(out_dir, 'mart')}'")
    mart_tables = {
        "fact_animal": written.fact,
        "agg_monthly_intake": written.agg_monthly,
        "agg_outcome_summary": written.outcome_summary,
    }
    for name, df in mart_tables.items():
        count_written(name, tables.replace_table(df, f"{database}.{name}", join_path(out_dir, "mart", name)))
    fact = spark.table(f"{database}.fact_animal")
    dims = {
        "dim_animal_type": mart.dim_animal_type(fact),
        "dim_breed": mart.dim_breed(fact),
        "dim_outcome_category": mart.dim_outcome_category(fact),
    }
    for name, df in dims.items():
        count_written(name, tables.replace_rows(
            df, f"{database}.{name}", DIMENSION_DDL[name], join_path(out_dir, "mart", name)))

    reread = StayMart(stays.raw_intakes, stays.raw_outcomes)
    reread.__dict__.update(clean_intakes=written.clean_intakes, clean_outcomes=written.clean_outcomes,
                           fact=fact, agg_monthly=spark.table(f"{database}.agg_monthly_intake"),
                           outcome_summary=spark.table(f"{database}.agg_outcome_summary"))
    named = reread.named_reports()
    suite = run_reports(reread.report_builders(), join_path(out_dir, "reports"))
    write_errors(spark, suite, out_dir)
    counts["report_suite_run"] = len(NAMED_REPORTS)
    for name, rows in suite.rows.items():
        if rows is not None:
            counts[name] = rows
    for name, df in reread.dashboard_datasets(named).items():
        path = join_path(out_dir, "dashboard", name)
        df.write.mode("overwrite").parquet(path)
        count_written(name, spark.read.parquet(path))
    return spark.createDataFrame(sorted(counts.items()), "dataset string, rows bigint")


def run_named_sql(spark: SparkSession, statements: dict[str, str]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Run named SQL statements over registered mart tables.

    Each statement is planned and then evaluated (a row count), so errors
    that only surface at execution are caught too; a failing statement is
    recorded with its error and the rest still run. Returns the results and
    the errors by name.
    """
    results: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for name, text in statements.items():
        try:
            df = spark.sql(text)
            df.count()
            results[name] = df
        except Exception as exc:
            errors[name] = f"{type(exc).__name__}: {exc}"
    return results, errors
