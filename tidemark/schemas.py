"""Declared record schemas. Nothing is ever inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One user action of the shop's behaviour log, as typed from a CSV line.
BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts_sec"]
BEHAVIOR = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", IntegerType()),
        StructField("behavior", StringType()),
        StructField("ts_sec", LongType()),
    ]
)

# One game catalogue row: all eight fields stay text.
CATALOG_FIELDS = ["id", "name", "price", "comment", "link", "release_date", "os", "etl_time"]
CATALOG = StructType([StructField(name, StringType()) for name in CATALOG_FIELDS])

# A security event; the wire (JSON) names are eventType, imageName, timestamp, instanceId.
SEC_EVENT_WIRE_NAMES = ["eventType", "imageName", "timestamp", "instanceId"]
SEC_EVENT = StructType(
    [
        StructField("event_type", StringType()),
        StructField("image_name", StringType()),
        StructField("event_ms", LongType()),
        StructField("instance_id", StringType()),
    ]
)

# Records as a Kafka source returns them (the subset of columns we use).
TOPIC_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
    ]
)

# A raw line of a text file, with where it came from.
RAW_LINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

# The release-year ranking as its SQL view names it.
RANKED_YEAR_VIEW_COLUMNS = ["No", "Year", "num"]
