"""Loading the landed feed tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through ``spark.read.parquet`` so filters and column selections of
the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.session import join_path, use_utc

INTAKES = "intake_records"
OUTCOMES = "outcome_records"
API_PAGES = "api_pages"
ENDPOINTS = "endpoints"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTAKES)


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTCOMES)


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_PAGES)


def read_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENDPOINTS)

