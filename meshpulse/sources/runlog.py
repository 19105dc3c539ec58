"""Append-only run log of bronze, silver and gold batches.

Records are only ever appended; the current state of a batch is folded from
its records (``operators.batches.batch_status``). Ids are unique per record:
a base taken from the clock at microsecond resolution plus a per-task offset.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshpulse.functions.quality import ts_lit
from meshpulse.sources import lake

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return lake.read_or_empty(spark, log_path, LOG_SCHEMA, [])


def append_records(
    batches: DataFrame,
    log_path: str,
    layer: str,
    status: str,
    started_at: dt.datetime,
    row_count: str | None = None,
    error: str | None = None,
) -> None:
    """Append one record per row of ``batches`` (columns batch_id, tenant_id[, row count])."""
    logged = now()
    base = int(time.time() * 1_000_000) * 1000
    finished = status != "STARTED"
    duration = int((logged - started_at).total_seconds() * 1000) if finished else None
    recs = batches.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("log_id"),
        F.col("batch_id"),
        F.lit(layer).alias("layer"),
        F.col("tenant_id"),
        F.lit(status).alias("status"),
        (F.col(row_count).cast("bigint") if row_count else F.lit(None).cast("bigint")).alias("row_count"),
        ts_lit(started_at).alias("started_at"),
        (ts_lit(logged) if finished else F.lit(None).cast("timestamp")).alias("completed_at"),
        F.lit(duration).cast("int").alias("duration_ms"),
        F.lit(error).cast("string").alias("error_message"),
        ts_lit(logged).alias("logged_at"),
    )
    lake.append(recs, log_path, [])


def log_single(
    spark: SparkSession,
    log_path: str,
    batch_id: str,
    layer: str,
    status: str,
    started_at: dt.datetime,
    tenant_id: str | None = None,
    row_count: int | None = None,
    error: str | None = None,
) -> None:
    """Append one record for a batch that is a whole run (silver and gold layers)."""
    one = spark.createDataFrame(
        [(batch_id, tenant_id, row_count)], "batch_id string, tenant_id string, n bigint"
    )
    append_records(one, log_path, layer, status, started_at, "n" if row_count is not None else None, error)
