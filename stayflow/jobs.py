"""Entry points: one function of (spark, data_dir) per job.

``data_dir`` is a folder holding the landed tables as ``<table>.parquet``
(``intake_records``, ``outcome_records``, ``api_pages``, ``endpoints``).
Reports and feature views are built lazily; callers decide whether to
collect, show or write them. Jobs that load a table (clean feeds, pairing,
mart) write it under the session's checkpoint root, mart tables also under
their name in the catalog, and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.functions.text import null_if_token
from stayflow.plans import clean, dashboard, fates, mart, pairing, refresh, reports, schema_load, trends, visits
from stayflow.plans.stays import StayMart
from stayflow.session import fresh_dir, join_path
from stayflow.sources import feeds, tables


def _mart(spark: SparkSession, data_dir: str) -> StayMart:
    return StayMart.from_dir(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.read_intakes(spark, data_dir), feeds.read_outcomes(spark, data_dir)


# -- cleaning ---------------------------------------------------------------

def clean_intakes(spark, data_dir):
    """Write the clean intakes, and how many raw rows were kept and dropped beside them."""
    return refresh.write_clean(feeds.read_intakes(spark, data_dir), clean.clean_intakes, "clean_intakes",
                               fresh_dir(spark, "clean-intakes"))[0]


def clean_outcomes(spark, data_dir):
    """Write the clean outcomes, and how many raw rows were kept and dropped beside them."""
    return refresh.write_clean(feeds.read_outcomes(spark, data_dir), clean.clean_outcomes, "clean_outcomes",
                               fresh_dir(spark, "clean-outcomes"))[0]


def intake_age_features(spark, data_dir):
    return clean.intake_age_features(feeds.read_intakes(spark, data_dir))


def sex_status_split(spark, data_dir):
    return clean.sex_status_split(*_raw(spark, data_dir))


def breed_features(spark, data_dir):
    return clean.breed_features(*_raw(spark, data_dir))


def intake_labels(spark, data_dir):
    return clean.intake_labels(feeds.read_intakes(spark, data_dir))


def outcome_labels(spark, data_dir):
    return clean.outcome_labels(feeds.read_outcomes(spark, data_dir))


def event_time_parts(spark, data_dir):
    return clean.event_time_parts(*_raw(spark, data_dir))


def timestamp_rejects(spark, data_dir):
    return clean.timestamp_rejects(*_raw(spark, data_dir))


# -- pairing ----------------------------------------------------------------

def latest_intake_per_animal(spark, data_dir):
    return pairing.latest_intake_per_animal(_mart(spark, data_dir).clean_intakes)


def latest_outcome_per_animal(spark, data_dir):
    return pairing.latest_outcome_per_animal(_mart(spark, data_dir).clean_outcomes)


def pair_latest_stays(spark, data_dir):
    """Write the paired table with all its columns, and return each pair's records and stay."""
    return tables.write_and_read(_mart(spark, data_dir).paired, fresh_dir(spark, "paired")).select(*pairing.STAY_COLUMNS)


def negative_stay_drops(spark, data_dir):
    m = _mart(spark, data_dir)
    return pairing.negative_stay_drops(m.clean_intakes, m.clean_outcomes)


# -- visits -----------------------------------------------------------------

def _written_history(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return tables.write_and_read(visits.stay_history(m.clean_intakes, m.clean_outcomes), join_path(folder, "visits"))


def stay_history(spark, data_dir, out_dir: str | None = None):
    """Write every visit, and the outcomes that end none beside them (``outcomes_without_visit``)."""
    folder = out_dir or fresh_dir(spark, "stay-history")
    history = _written_history(spark, data_dir, folder)
    left = visits.outcomes_without_visit(_mart(spark, data_dir).clean_outcomes, history)
    left.write.mode("overwrite").parquet(join_path(folder, "outcomes_without_visit"))
    return history.select(*visits.HISTORY_COLUMNS)


def adoption_return_rate(spark, data_dir):
    return visits.adoption_return_rate(_written_history(spark, data_dir, fresh_dir(spark, "stay-history")))


def stay_survival_curve(spark, data_dir):
    return visits.stay_survival_curve(_written_history(spark, data_dir, fresh_dir(spark, "stay-history")))


def visit_mart(spark, data_dir):
    """Write ``fact_visit`` and compare its live outcome rates with those of ``fact_animal``."""
    m = _mart(spark, data_dir).with_clean_written(fresh_dir(spark, "visit-mart"))
    by_visit = _replace(visits.fact_visit(m.clean_intakes, m.clean_outcomes), "fact_visit")
    return visits.live_rates_by_grain(by_visit, m.fact_with("outcome_year", "animal_type", "is_live_outcome"))


# -- mart -------------------------------------------------------------------

def _replace(df: DataFrame, name: str) -> DataFrame:
    return tables.replace_table(df, name, fresh_dir(df.sparkSession, name))


def _refill(df: DataFrame, name: str) -> DataFrame:
    return tables.replace_rows(df, name, refresh.DIMENSION_DDL[name], fresh_dir(df.sparkSession, name))


def _outcome_summary(spark, data_dir):
    return mart.agg_outcome_summary(_mart(spark, data_dir).fact_with("animal_type", "outcome_category"))


def fact_animal(spark, data_dir):
    return _replace(_mart(spark, data_dir).fact, "fact_animal")


def agg_monthly_intake(spark, data_dir):
    return _replace(_mart(spark, data_dir).agg_monthly, "agg_monthly_intake")


def agg_outcome_summary(spark, data_dir):
    return _replace(_outcome_summary(spark, data_dir), "agg_outcome_summary")


def dim_animal_type(spark, data_dir):
    return _refill(mart.dim_animal_type(_mart(spark, data_dir).fact_with("animal_type")), "dim_animal_type")


def dim_breed(spark, data_dir):
    return _refill(mart.dim_breed(_mart(spark, data_dir).fact_with("primary_breed")), "dim_breed")


def dim_outcome_category(spark, data_dir):
    return _refill(mart.dim_outcome_category(_mart(spark, data_dir).fact_with("outcome_category")),
                   "dim_outcome_category")


def mart_row_counts(spark, data_dir):
    """Rows of every stage and mart table, counted on the written tables."""
    m = refresh.materialized_mart(_mart(spark, data_dir), fresh_dir(spark, "row-counts"))
    return mart.row_counts({
        "raw_intakes": m.raw_intakes,
        "raw_outcomes": m.raw_outcomes,
        "clean_intakes": m.clean_intakes,
        "clean_outcomes": m.clean_outcomes,
        "paired": m.paired,
        "fact_animal": m.fact,
        "agg_monthly_intake": m.agg_monthly,
        "agg_outcome_summary": m.outcome_summary,
    })


def mart_schema_load(spark, data_dir):
    """Fill the mart's six declared tables in a database of their own, check their keys and profile their columns."""
    m, folder = _mart(spark, data_dir), fresh_dir(spark, "declared-mart")
    return schema_load.load_mart(spark, m.fact, m.agg_monthly, folder, refresh.database_name(folder))


# -- reports ----------------------------------------------------------------

def monthly_intake_trend(spark, data_dir):
    return reports.monthly_intake_trend(_mart(spark, data_dir).agg_monthly)


def monthly_intake_rolling(spark, data_dir):
    return reports.monthly_intake_rolling(_mart(spark, data_dir).agg_monthly)


def monthly_intake_rolling_avg(spark, data_dir):
    return reports.monthly_intake_rolling_avg(_mart(spark, data_dir).agg_monthly)


def outcome_distribution(spark, data_dir):
    return reports.outcome_distribution(_outcome_summary(spark, data_dir))


def los_by_intake_type(spark, data_dir):
    return reports.los_by_intake_type(_mart(spark, data_dir).fact_with("intake_type", "animal_type"))


def los_by_intake_type_range(spark, data_dir):
    return reports.los_by_intake_type_range(_mart(spark, data_dir).fact_with("intake_type", "animal_type"))


def top_breeds_by_volume(spark, data_dir):
    return reports.top_breeds_by_volume(_mart(spark, data_dir).fact_with("primary_breed", "animal_type"))


def dog_breed_adoption_rate(spark, data_dir):
    return reports.dog_breed_adoption_rate(
        _mart(spark, data_dir).fact_with("primary_breed", "animal_type", "outcome_category"))


def seasonal_intake(spark, data_dir):
    return reports.seasonal_intake(
        _mart(spark, data_dir).fact_with("intake_season", "intake_month", "animal_type"))


def live_outcome_rate_by_year(spark, data_dir):
    return reports.live_outcome_rate_by_year(
        _mart(spark, data_dir).fact_with("outcome_year", "animal_type", "is_live_outcome"))


def named_vs_unnamed(spark, data_dir):
    return reports.named_vs_unnamed(_mart(spark, data_dir).fact_with("has_name", "outcome_category"))


def monthly_outcome_volume(spark, data_dir):
    return reports.monthly_outcome_volume(_mart(spark, data_dir).clean_outcomes)


def monthly_net_flow(spark, data_dir):
    m = _mart(spark, data_dir)
    return reports.monthly_net_flow(m.agg_monthly, reports.monthly_outcome_volume(m.clean_outcomes))


def live_outcome_rate_by_month(spark, data_dir):
    return reports.live_outcome_rate_by_month(_mart(spark, data_dir).fact_with(
        "outcome_year", "outcome_month", "animal_type", "is_live_outcome"))


def los_by_age_group(spark, data_dir):
    return reports.los_by_age_group(_mart(spark, data_dir).fact_with("age_group", "animal_type"))


def adoption_rate_by_age_group(spark, data_dir):
    return reports.adoption_rate_by_age_group(
        _mart(spark, data_dir).fact_with("age_group", "animal_type", "outcome_category"))


def intake_condition_outcomes(spark, data_dir):
    return reports.intake_condition_outcomes(
        _mart(spark, data_dir).fact_with("intake_condition", "outcome_category"))


def mix_vs_single_breed_adoption(spark, data_dir):
    return reports.mix_vs_single_breed_adoption(
        _mart(spark, data_dir).fact_with("animal_type", "is_mix", "outcome_category"))


def neuter_status_change(spark, data_dir):
    return reports.neuter_status_change(_mart(spark, data_dir).fact_with(
        "animal_type", "neuter_status_intake", "neuter_status_outcome"))


def repeat_intake_animals(spark, data_dir):
    return reports.repeat_intake_animals(_mart(spark, data_dir).clean_intakes)


def found_location_hotspots(spark, data_dir):
    return reports.found_location_hotspots(_mart(spark, data_dir).clean_intakes)


def yearly_intake_totals(spark, data_dir):
    return reports.yearly_intake_totals(_mart(spark, data_dir).agg_monthly)


def breed_stay_ranking(spark, data_dir):
    return reports.breed_stay_ranking(_mart(spark, data_dir).fact_with("primary_breed", "animal_type"))


def outcome_subtype_breakdown(spark, data_dir):
    return reports.outcome_subtype_breakdown(
        _mart(spark, data_dir).fact_with("outcome_category", "outcome_subtype"))


def intake_dow_profile(spark, data_dir):
    return reports.intake_dow_profile(_mart(spark, data_dir).clean_intakes)


def approx_stay_quantiles(spark, data_dir):
    return reports.approx_stay_quantiles(_mart(spark, data_dir).fact_with("intake_type", "animal_type"))


def approx_distinct_animals_monthly(spark, data_dir):
    return reports.approx_distinct_animals_monthly(_mart(spark, data_dir).clean_intakes)


def record_fates(spark, data_dir):
    return fates.record_fates(*_raw(spark, data_dir))


def intake_vs_prepandemic(spark, data_dir):
    return trends.intake_vs_prepandemic(_mart(spark, data_dir).agg_monthly)


def intake_forecast(spark, data_dir):
    return trends.intake_forecast(_mart(spark, data_dir).agg_monthly)


def live_rate_change_drivers(spark, data_dir):
    return trends.live_rate_change_drivers(
        _mart(spark, data_dir).fact_with("outcome_year", "is_live_outcome", *trends.SEGMENT))


# -- dashboard datasets -----------------------------------------------------


def intake_series(spark, data_dir):
    return dashboard.intake_series(monthly_intake_trend(spark, data_dir))


def outcome_matrix(spark, data_dir):
    return dashboard.outcome_matrix(outcome_distribution(spark, data_dir))


def live_rate_vs_threshold(spark, data_dir):
    return dashboard.live_rate_vs_threshold(live_outcome_rate_by_year(spark, data_dir))


def top_dog_breeds(spark, data_dir):
    return dashboard.top_dog_breeds(top_breeds_by_volume(spark, data_dir))


def adoption_rate_bands(spark, data_dir):
    return dashboard.adoption_rate_bands(dog_breed_adoption_rate(spark, data_dir))


def los_matrix(spark, data_dir):
    return dashboard.los_matrix(los_by_intake_type(spark, data_dir))


def key_findings(spark, data_dir):
    return dashboard.key_findings(spark, _mart(spark, data_dir).named_reports())


# -- ingest -----------------------------------------------------------------

def json_page_records(spark, data_dir):
    from stayflow.sources import pages
    return pages.page_records(feeds.read_api_pages(spark, data_dir))


def crawl_audit(spark, data_dir):
    from stayflow.sources import pages
    return pages.crawl_audit(feeds.read_api_pages(spark, data_dir), feeds.read_endpoints(spark, data_dir))


def ingest_feed_pages(spark, data_dir, out_dir: str | None = None):
    """Land the feeds of all complete crawls in ``out_dir`` and return the landed records."""
    from stayflow.sources import pages
    paths = pages.land_crawled_feeds(feeds.read_api_pages(spark, data_dir), feeds.read_endpoints(spark, data_dir),
                                     out_dir or fresh_dir(spark, "feeds"))
    return spark.read.parquet(paths["records"])


def paged_feed_scan_capped(spark, data_dir, max_records=None):
    from stayflow.sources import pages
    return pages.capped_scan(feeds.read_api_pages(spark, data_dir),
                             feeds.read_endpoints(spark, data_dir), max_records)


def csv_feed_scan(spark, data_dir, files: int = 4):
    """Round-trip the raw intake feed through headed CSV files and read it back."""
    from stayflow.schemas import INTAKE_TEXT_COLUMNS
    from stayflow.sources import csv_files
    raw = feeds.read_table(spark, data_dir, feeds.INTAKES)
    folder = fresh_dir(spark, "csv-feed")
    columns = ["source_seq", *reversed(INTAKE_TEXT_COLUMNS)]
    csv_files.write_csv(raw, folder, files=files, columns=columns)
    return csv_files.read_csv(spark, folder, [*INTAKE_TEXT_COLUMNS, "source_seq"],
                              types={"source_seq": "bigint"})


# -- streams ----------------------------------------------------------------
#
# Each stream job reads the landed table as a file stream, runs until it has
# caught up, and returns the resulting table. State and outputs live in a
# fresh folder under the session's checkpoint root; calling the lower-level
# ``stayflow.streaming`` functions with a fixed folder resumes from there.

def _stream(spark, data_dir, name):
    from stayflow import schemas
    from stayflow.streaming.common import table_stream
    schema = {feeds.INTAKES: schemas.INTAKE_RAW, feeds.OUTCOMES: schemas.OUTCOME_RAW,
              feeds.API_PAGES: schemas.API_PAGES}[name]
    return table_stream(spark, data_dir, name, schema)


def stream_feed_dedup(spark, data_dir):
    from stayflow.streaming.feeds import run_dedup
    return run_dedup(spark, _stream(spark, data_dir, feeds.INTAKES), fresh_dir(spark, "feed-dedup"))


def stream_monthly_intake_counts(spark, data_dir):
    from stayflow.streaming.feeds import run_monthly_intake_counts
    counts, _late = run_monthly_intake_counts(
        spark, _stream(spark, data_dir, feeds.INTAKES), fresh_dir(spark, "monthly-intakes"))
    return counts


def stream_outcome_category_counts(spark, data_dir):
    from stayflow.streaming.keyed import run_outcome_category_counts
    return run_outcome_category_counts(
        spark, _stream(spark, data_dir, feeds.OUTCOMES), fresh_dir(spark, "outcome-counts"))


def stream_latest_pairing(spark, data_dir):
    from stayflow.streaming.keyed import run_latest_pairing
    return run_latest_pairing(spark, _stream(spark, data_dir, feeds.INTAKES),
                              _stream(spark, data_dir, feeds.OUTCOMES), fresh_dir(spark, "pairing"))


def stream_late_record_audit(spark, data_dir):
    from stayflow.streaming.feeds import run_late_record_audit
    intake = run_late_record_audit(spark, _stream(spark, data_dir, feeds.INTAKES), "intake",
                                   fresh_dir(spark, "late-intakes"))
    outcome = run_late_record_audit(spark, _stream(spark, data_dir, feeds.OUTCOMES), "outcome",
                                    fresh_dir(spark, "late-outcomes"))
    return intake.unionByName(outcome)


def stream_page_ingest(spark, data_dir):
    from stayflow.streaming.pages import run_page_ingest
    return run_page_ingest(spark, _stream(spark, data_dir, feeds.API_PAGES),
                           feeds.read_endpoints(spark, data_dir), fresh_dir(spark, "page-ingest")).drop("completed_by")


def stream_api_to_fact(spark, data_dir):
    from stayflow.streaming.pages import run_api_to_fact
    return run_api_to_fact(spark, _stream(spark, data_dir, feeds.API_PAGES),
                           feeds.read_endpoints(spark, data_dir), fresh_dir(spark, "api-to-fact"))


# -- whole runs -------------------------------------------------------------

def report_suite_run(spark, data_dir):
    return refresh.report_suite(spark, _mart(spark, data_dir), fresh_dir(spark, "report-suite"))


def full_refresh_run(spark, data_dir):
    return refresh.full_refresh(spark, _mart(spark, data_dir), fresh_dir(spark, "full-refresh"))


# -- model ------------------------------------------------------------------

def live_outcome_model(spark, data_dir):
    """Scores of later-year animals; the fitted model is saved under the checkpoint root."""
    from stayflow.plans import model
    run = model.train_and_score(_mart(spark, data_dir).fact_with(*model.COLUMNS), model_path=fresh_dir(spark, "live-model"))
    return run.scores


def adoption_odds(spark, data_dir):
    from stayflow.plans import odds
    return odds.adoption_odds(_mart(spark, data_dir).fact_with("outcome_category", *odds.ATTRIBUTES))


def length_of_stay_distribution(spark, data_dir):
    return reports.length_of_stay_distribution(_mart(spark, data_dir).fact_with("animal_type"))


def month_end_census(spark, data_dir):
    m = _mart(spark, data_dir)
    paired = pairing.paired_animals(m.clean_intakes, m.clean_outcomes, ["animal_id", "animal_type"])
    return reports.month_end_census(paired.withColumn("animal_type", null_if_token("animal_type")))
