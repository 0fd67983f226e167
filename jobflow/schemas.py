"""Record layouts used across the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten posting columns stored in the lake, in lake order (ingest_date is
# the partition column and comes after them).
LAKE_COLUMNS = [
    "title",
    "date_posted",
    "description",
    "detail_url",
    "state",
    "city",
    "company_name",
    "employment_type",
    "country_name",
    "country_code",
]

# Fields of a raw posting as the postings API returns it.
RAW_POSTING_FIELDS = [
    "title",
    "date_posted",
    "description",
    "detail_url",
    "country",
    "state",
    "city",
    "company_name",
    "source",
    "location",
]

# Fields a clean posting keeps from the raw one (source and location dropped).
CLEAN_POSTING_FIELDS = [f for f in RAW_POSTING_FIELDS if f not in ("source", "location")]

# The heading that fills employment_type in clean postings.
EMPLOYMENT_TYPE_HEADING = "Employment type"

# Text fields of a search request, then its recipient.
REQUEST_TEXT_FIELDS = ["name", "user_id", "location", "employment_type", "description"]
REQUEST_FIELDS = REQUEST_TEXT_FIELDS + ["chat_id"]

REQUEST_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in REQUEST_TEXT_FIELDS]
    + [T.StructField("chat_id", T.LongType())]
)

SUBSCRIPTION_COLUMNS = REQUEST_TEXT_FIELDS + ["subscribed_on", "chat_id"]

CRITERIA_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

LAKE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LAKE_COLUMNS]
    + [T.StructField("ingest_date", T.DateType())]
)


def string_struct(fields: list[str]) -> T.StructType:
    """A struct of nullable string fields, used to decode JSON objects."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])
