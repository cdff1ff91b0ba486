"""Declared schemas of the input tables.

Reading with an explicit schema keeps every job independent of file-level
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# The eleven text fields of the bike-share trip export, in export order.
TRIP_COLUMNS = (
    "id",
    "duration",
    "start_date",
    "start_station",
    "start_terminal",
    "end_date",
    "end_station",
    "end_terminal",
    "bike_no",
    "subscriber_type",
    "zip_code",
)

BUSINESS_SCHEMA = _strings("business_id", "full_address", "categories")
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
    ]
)
REVIEWER_SCHEMA = _strings("user_id", "name")
TRIP_SCHEMA = _strings(*TRIP_COLUMNS)
LINK_SCHEMA = StructType([StructField("src", LongType()), StructField("dst", LongType())])
PROFILE_RATING_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", DoubleType()),
    ]
)
REC_LOG_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("result", IntegerType()),
        StructField("unix_ts", LongType()),
    ]
)
USER_KEYWORD_SCHEMA = StructType([StructField("user_id", LongType()), StructField("keywords", StringType())])
REC_ITEM_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("category", StringType()),
        StructField("keywords", StringType()),
    ]
)
CORPUS_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
WORD_LIST_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
MEASUREMENT_SCHEMA = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("f1", DoubleType()),
        StructField("f2", DoubleType()),
        StructField("f3", DoubleType()),
        StructField("f4", DoubleType()),
        StructField("species", StringType()),
    ]
)

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "reviewers": REVIEWER_SCHEMA,
    "bike_trips": TRIP_SCHEMA,
    "links": LINK_SCHEMA,
    "profile_ratings": PROFILE_RATING_SCHEMA,
    "rec_log": REC_LOG_SCHEMA,
    "user_keywords": USER_KEYWORD_SCHEMA,
    "rec_items": REC_ITEM_SCHEMA,
    "corpus_lines": CORPUS_LINE_SCHEMA,
    "word_lists": WORD_LIST_SCHEMA,
    "measurements": MEASUREMENT_SCHEMA,
}
