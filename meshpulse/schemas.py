"""Table schemas and column lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one raw device reading, in delivery order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("firmware_version", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("signal_strength_dbm", T.IntegerType()),
        T.StructField("throughput_mbps_down", T.DoubleType()),
        T.StructField("throughput_mbps_up", T.DoubleType()),
        T.StructField("connected_clients", T.IntegerType()),
        T.StructField("cpu_utilization_pct", T.DoubleType()),
        T.StructField("memory_utilization_pct", T.DoubleType()),
        T.StructField("channel_utilization_pct_2g", T.DoubleType()),
        T.StructField("channel_utilization_pct_5g", T.DoubleType()),
        T.StructField("uptime_seconds", T.LongType()),
        T.StructField("reboot_flag", T.BooleanType()),
        T.StructField("error_codes", T.ArrayType(T.StringType())),
        T.StructField("geo_region", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Stamps added when a row is landed in bronze.
INGEST_COLUMNS = ["_ingest_timestamp", "_source_file", "_ingest_date"]
BRONZE_COLUMNS = RAW_COLUMNS + INGEST_COLUMNS
BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("_ingest_timestamp", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingest_date", T.StringType()),
    ]
)

# Bronze rows as the landing reader returns them: raw fields, the raw text of
# unreadable lines, then the ingest stamps.
LANDED_COLUMNS = RAW_COLUMNS + ["_corrupt_record"] + INGEST_COLUMNS

SILVER_COLUMNS = [
    "event_id",
    "tenant_id",
    "device_id",
    "device_model",
    "firmware_version",
    "event_timestamp",
    "event_date",
    "event_hour",
    "signal_strength_dbm",
    "signal_quality_bucket",
    "throughput_mbps_down",
    "throughput_mbps_up",
    "throughput_ratio",
    "connected_clients",
    "cpu_utilization_pct",
    "memory_utilization_pct",
    "health_score",
    "reboot_flag",
    "error_count",
    "geo_region",
    "_source_ingest_ts",
    "_processed_timestamp",
]

QUARANTINE_COLUMNS = BRONZE_COLUMNS + ["_dq_failed_rules", "_quarantined_at"]

# Attributes tracked by the versioned device dimension.
TRACKED_ATTRIBUTES = ["device_model", "firmware_version", "geo_region"]

DIM_COLUMNS = [
    "device_sk",
    "device_id",
    "tenant_id",
    "device_model",
    "firmware_version",
    "geo_region",
    "valid_from",
    "valid_to",
    "is_current",
    "row_hash",
]

DIM_SCHEMA = T.StructType(
    [
        T.StructField("device_sk", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("firmware_version", T.StringType()),
        T.StructField("geo_region", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("row_hash", T.StringType()),
    ]
)

# Partition layout of each lake table.
BRONZE_PARTITIONS = ["_ingest_date", "tenant_id"]
QUARANTINE_PARTITIONS = ["_ingest_date"]
SILVER_PARTITIONS = ["event_date", "tenant_id"]
GOLD_PARTITIONS = ["event_date", "tenant_id"]
DIM_PARTITIONS = ["tenant_id"]
