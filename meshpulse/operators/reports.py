"""Reports over gold tables: one tenant's SLA and throughput, worst devices, reboot storms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshpulse.operators.gold import EXACT
from meshpulse.operators.monitoring import date_window


def tenant_sla_report(sla_hourly: DataFrame, tenant_id: str, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """One tenant's hourly SLA rows for the last ``days``, by date and hour."""
    return (
        date_window(sla_hourly.filter(F.col("tenant_id") == tenant_id), as_of, days)
        .orderBy("event_date", "event_hour")
    )


def worst_devices(
    health_daily: DataFrame, tenant_id: str, as_of: dt.datetime | str, days: int = 7, top: int = 50
) -> DataFrame:
    """A tenant's ``top`` devices with the lowest unweighted mean of daily health.

    Ordering uses the exact decimal mean, ties by device_id. The top-k limit is
    the report itself.
    """
    per_device = (
        date_window(health_daily.filter(F.col("tenant_id") == tenant_id), as_of, days)
        .groupBy("device_id")
        .agg(
            F.avg(F.col("avg_health_score").cast(EXACT)).alias("exact_mean"),
            F.sum("reboot_count").cast("bigint").alias("total_reboots"),
            F.sum("total_errors").cast("bigint").alias("total_errors"),
            F.sum("poor_signal_events").cast("bigint").alias("poor_signal_events"),
        )
    )
    order = [F.col("exact_mean").asc_nulls_last(), F.col("device_id").asc()]
    # orderBy + limit is planned as a per-partition top-k merged once; the
    # numbering window then runs over at most ``top`` rows.
    lowest = per_device.orderBy(*order).limit(top)
    ranked = lowest.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "device_id",
        F.col("exact_mean").cast("double").alias("avg_health_score"),
        "total_reboots", "total_errors", "poor_signal_events",
        F.col("rank").cast("int"),
    ).orderBy("rank")


def reboot_storms(
    health_daily: DataFrame, as_of: dt.datetime | str, days: int = 30, min_reboots: int = 3
) -> DataFrame:
    """Device-days with more than ``min_reboots`` reboots, all tenants, most first."""
    return (
        date_window(health_daily.filter(F.col("reboot_count") > min_reboots), as_of, days)
        .select("tenant_id", "device_id", "event_date", "reboot_count", "avg_health_score")
        .orderBy(F.col("reboot_count").desc(), "tenant_id", "device_id", "event_date")
    )


def throughput_trend(network_daily: DataFrame, tenant_id: str, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """One tenant's daily devices, download percentiles and mean signal, by date."""
    return (
        date_window(network_daily.filter(F.col("tenant_id") == tenant_id), as_of, days)
        .select(
            "event_date", "active_devices",
            "throughput_down_p50_mbps", "throughput_down_p95_mbps", "throughput_down_p99_mbps",
            "avg_signal_dbm",
        )
        .orderBy("event_date")
    )
