"""The append-only batch run log: fold it into current status and skip finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_KEY = ["batch_id", "layer"]
ERROR_TEXT_LIMIT = 1000


def normalised_status():
    return F.upper(F.trim(F.col("status")))


def successful_batches(log: DataFrame, layer: str) -> DataFrame:
    """Distinct batch ids of ``layer`` with a SUCCESS record (any case, trimmed)."""
    return (
        log.filter((F.col("layer") == layer) & (normalised_status() == "SUCCESS"))
        .select("batch_id")
        .distinct()
    )


def skip_processed(lines: DataFrame, log: DataFrame, layer: str = "bronze", path_col: str = "file_path") -> DataFrame:
    """Input rows whose file has no successful batch record of ``layer``; rows kept as they are."""
    done = successful_batches(log, layer).withColumnRenamed("batch_id", path_col)
    return lines.join(done, path_col, "left_anti")


def batch_status(log: DataFrame) -> DataFrame:
    """One row per (batch_id, layer) with the latest attempt's status and figures.

    The latest record is the greatest ``logged_at``, ties by greatest
    ``log_id``. ``attempts`` counts distinct ``started_at`` values.
    """
    latest = F.max_by(
        F.struct("tenant_id", "status", "row_count", "started_at", "completed_at",
                 "duration_ms", "error_message"),
        F.struct("logged_at", "log_id"),
    )
    out = log.groupBy(*BATCH_KEY).agg(
        latest.alias("r"), F.count_distinct("started_at").alias("attempts")
    )
    return out.select(
        *BATCH_KEY,
        F.col("r.tenant_id").alias("tenant_id"),
        F.upper(F.trim(F.col("r.status"))).alias("status"),
        F.col("r.row_count").alias("row_count"),
        F.col("r.started_at").alias("started_at"),
        F.col("r.completed_at").alias("completed_at"),
        F.col("r.duration_ms").alias("duration_ms"),
        F.substring(F.col("r.error_message"), 1, ERROR_TEXT_LIMIT).alias("error_message"),
        F.col("attempts").cast("bigint"),
    )
