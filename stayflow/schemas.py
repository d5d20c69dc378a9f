"""Schemas of the raw feeds and the page table, declared rather than inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTAKE_TEXT_COLUMNS = (
    "animal_id", "datetime", "monthyear", "name", "found_location", "intake_type",
    "intake_condition", "animal_type", "sex_upon_intake", "age_upon_intake", "breed", "color",
)
OUTCOME_TEXT_COLUMNS = (
    "animal_id", "datetime", "monthyear", "date_of_birth", "outcome_type", "outcome_subtype",
    "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
)


def _feed_schema(text_columns: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField(c, StringType(), True) for c in text_columns]
        + [StructField("source_seq", LongType(), True)]
    )


INTAKE_RAW = _feed_schema(INTAKE_TEXT_COLUMNS)
OUTCOME_RAW = _feed_schema(OUTCOME_TEXT_COLUMNS)

API_PAGES = StructType([
    StructField("page_id", LongType(), True),
    StructField("crawl_id", LongType(), True),
    StructField("endpoint_id", LongType(), True),
    StructField("page_offset", LongType(), True),
    StructField("page_limit", IntegerType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("body", StringType(), True),
])

ENDPOINTS = StructType([
    StructField("endpoint_id", LongType(), True),
    StructField("feed", StringType(), True),
    StructField("resource", StringType(), True),
    StructField("page_limit", IntegerType(), True),
    StructField("order_by", StringType(), True),
])

PAGE_RECORD = StructType([
    StructField("feed", StringType(), True),
    StructField("crawl_id", LongType(), True),
    StructField("page_offset", LongType(), True),
    StructField("position", IntegerType(), True),
    StructField("source_seq", LongType(), True),
    StructField("fields", MapType(StringType(), StringType()), True),
])
