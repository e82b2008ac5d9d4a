"""Schemas of the warehouse's data sets."""

from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

METADATA = StructType(
    [
        StructField("device", StringType()),
        StructField("region", StringType()),
    ]
)

# One raw event record as producers deliver it.  Unknown keys are ignored.
RAW_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("content_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("metadata", METADATA),
    ]
)

RAW_EVENT_WITH_BATCH = StructType(RAW_EVENT.fields + [StructField("batch", StringType())])

STAGED_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("content_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("metadata", METADATA),
        StructField("batch", StringType()),
    ]
)

FACT_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("content_id", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("date_key", StringType()),
    ]
)

DIM_USERS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("region", StringType()),
        StructField("user_segment", StringType()),
    ]
)

DIM_USER_PLATFORMS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("region", StringType()),
        StructField("platform", StringType()),
    ]
)

# Values the raw feed is expected to carry.
EVENT_TYPES = ["post", "like", "share", "comment", "follow"]
DEVICES = ["iOS", "Android", "Web"]
HOME_REGION = "US"
