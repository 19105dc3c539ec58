"""How customers fare: silent and degraded devices, throughput drops, firmware and weekly rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshpulse.functions.quality import as_timestamp, ts_lit
from meshpulse.operators.gold import HEALTHY_SCORE, PERCENTILE_ACCURACY, exact_mean, exact_sum

DEVICE = ["tenant_id", "device_id"]


def _reboots() -> Column:
    return F.count_if(F.coalesce(F.col("reboot_flag"), F.lit(False)))


def silent_devices(dim: DataFrame, silver: DataFrame, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Devices of the current dimension without a silver event in the last ``days`` days.

    Devices never heard of are included, with a NULL ``last_event_ts``.
    """
    attributes = ["device_model", "firmware_version", "geo_region"]
    current = dim.filter("is_current").groupBy(*DEVICE).agg(
        F.max_by(F.struct(*attributes), F.struct("valid_from", "row_hash")).alias("a")
    )
    last = silver.groupBy(*DEVICE).agg(F.max("event_timestamp").alias("last_event_ts"))
    quiet = F.col("last_event_ts").isNull() | (F.col("last_event_ts") < ts_lit(as_timestamp(as_of) - dt.timedelta(days=days)))
    silence = F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_event_ts")
    return current.join(last, DEVICE, "left").filter(quiet).select(
        *DEVICE, *[F.col("a").getField(c).alias(c) for c in attributes], "last_event_ts",
        F.floor(silence / F.lit(86_400_000_000)).cast("int").alias("days_silent"),
    )


def firmware_health_trend(silver: DataFrame) -> DataFrame:
    """Per tenant, day and reported firmware version: devices, mean health and reboots per device.

    Rows are first reduced to one per device, so devices are counted without a
    second pass over the events.
    """
    key = ["tenant_id", "event_date", "firmware_version"]
    per_device = silver.groupBy(*key, "device_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("health_score").alias("health"), _reboots().alias("reboots")
    )
    out = per_device.groupBy(*key).agg(
        F.count("device_id").alias("active_devices"),
        F.sum("n").alias("event_count"),
        (F.sum("health").cast("decimal(26,12)") / F.sum("n").cast("decimal(12,0)")).cast("double").alias("avg_health_score"),
        F.sum("reboots").alias("reboot_count"),
    )
    return out.withColumn("reboot_rate", F.col("reboot_count").cast("double") / F.col("active_devices"))


def throughput_drops(device_days: DataFrame, window_days: int = 7, share: float = 0.5) -> DataFrame:
    """Device-days whose mean download throughput is below ``share`` of the device's own level.

    That level is the mean of its daily values over the ``window_days`` calendar
    days before; days without a value do not count.
    """
    before = (
        Window.partitionBy(*DEVICE)
        .orderBy(F.unix_date(F.to_date("event_date")))
        .rangeBetween(-window_days, -1)
    )
    value = F.col("avg_throughput_down_mbps")
    return (
        device_days.select(*DEVICE, "event_date", "avg_throughput_down_mbps")
        .withColumn("baseline_mbps", F.avg(value.cast("decimal(28,12)")).over(before).cast("double"))
        .filter(value < F.lit(share) * F.col("baseline_mbps"))
        .withColumn("ratio", value / F.col("baseline_mbps"))
    )


def _device_hours(silver: DataFrame, healthy_score: int) -> DataFrame:
    """One row per device and hour with events: ``started_at``, mean score and whether it was healthy."""
    hours = silver.groupBy(*DEVICE, F.date_trunc("hour", "event_timestamp").alias("started_at")).agg(
        exact_sum("health_score").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return hours.select(
        *DEVICE, "started_at",
        (F.col("s") >= F.lit(healthy_score) * F.col("n")).alias("healthy"),
        (F.col("s").cast("decimal(26,12)") / F.col("n").cast("decimal(12,0)")).alias("mean"),
    )


def degraded_device_episodes(silver: DataFrame, healthy_score: int = HEALTHY_SCORE) -> DataFrame:
    """Runs of degraded hours of a device, each ended by its next healthy hour.

    Hours without events neither end nor lengthen an episode. Degraded hours of
    one episode have the same next healthy hour, which serves as its key. A
    device's window holds one row per hour, however many events it sends.
    """
    following = Window.partitionBy(*DEVICE).orderBy("started_at").rowsBetween(1, Window.unboundedFollowing)
    hours = _device_hours(silver, healthy_score).withColumn(
        "recovered_at", F.min(F.when(F.col("healthy"), F.col("started_at"))).over(following)
    )
    return hours.filter(~F.col("healthy")).groupBy(*DEVICE, "recovered_at").agg(
        F.min("started_at").alias("started_at"),
        F.max("started_at").alias("last_degraded_at"),
        F.count(F.lit(1)).alias("degraded_hours"),
        F.min("mean").cast("double").alias("min_health_score"),
    ).select(*DEVICE, "started_at", "last_degraded_at", "recovered_at", "degraded_hours", "min_health_score")


def tenant_kpis_weekly(
    silver: DataFrame, healthy_score: int = HEALTHY_SCORE, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Weekly rollup per tenant: reach, health, share of healthy device-hours, throughput, faults.

    Weeks start on Monday. Devices and device-hours are counted apart from the
    percentiles, so that there is one sketch per tenant and week.
    """
    def week(day: Column) -> Column:
        return F.to_date(F.date_trunc("week", day)).alias("week_start")

    hours = _device_hours(silver, healthy_score).groupBy("tenant_id", week(F.col("started_at")), "device_id").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if("healthy").alias("healthy_hours")
    )
    reach = hours.groupBy("tenant_id", "week_start").agg(
        F.count("device_id").alias("active_devices"),
        (F.lit(100.0) * F.sum("healthy_hours") / F.sum("hours")).alias("healthy_hours_pct"),
    )
    events = silver.groupBy("tenant_id", week(F.col("event_timestamp"))).agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean("health_score").alias("avg_health_score"),
        F.percentile_approx("throughput_mbps_down", F.array(F.lit(0.05), F.lit(0.5)), accuracy).alias("q"),
        _reboots().alias("reboot_count"),
        F.coalesce(F.sum(F.col("error_count").cast("bigint")), F.lit(0)).alias("total_errors"),
    )
    return events.join(reach, ["tenant_id", "week_start"]).select(
        "tenant_id", "week_start", "active_devices", "event_count", "avg_health_score", "healthy_hours_pct",
        F.col("q")[0].alias("throughput_down_p05_mbps"), F.col("q")[1].alias("throughput_down_p50_mbps"),
        "reboot_count", "total_errors",
    )
