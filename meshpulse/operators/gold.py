"""Gold KPI tables built from silver events.

Means are taken over exact decimal sums, so they do not depend on the order in
which Spark adds partial sums, and threshold tests compare sums with
``threshold * count`` instead of rounded means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshpulse.functions.quality import as_timestamp, ts_lit

# Scale used for exact sums of measured doubles.
EXACT = "decimal(38,12)"

# sketch accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000

DAILY_KEY = ["tenant_id", "device_id", "event_date"]
HOURLY_KEY = ["tenant_id", "event_date", "event_hour"]


def _stamp(run_ts: dt.datetime | None) -> Column:
    return ts_lit(run_ts) if run_ts is not None else F.current_timestamp()


def exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(EXACT))


def _quotient(total: Column, n: Column) -> Column:
    """``total / n`` rounded to double once: the division keeps 24 decimal places."""
    return (total.cast("decimal(26,12)") / n.cast("decimal(12,0)")).cast("double")


def exact_mean(col: str) -> Column:
    """Mean of the non-NULL values from an exact sum; NULL when there are none."""
    n = F.count(F.col(col))
    return F.when(n > 0, _quotient(exact_sum(col), n))


def int_mean(col: str) -> Column:
    """Mean of an integer column from an exact 64-bit sum."""
    n = F.count(F.col(col))
    return F.when(n > 0, _quotient(F.sum(F.col(col).cast("bigint")), n))


def pct(part: Column, whole: Column, digits: int) -> Column:
    """``round(part / whole * 100, digits)`` half up, with one rounding of the quotient."""
    return F.round(part.cast("double") * 100.0 / whole, digits)


def _reboots() -> Column:
    return F.count_if(F.coalesce(F.col("reboot_flag"), F.lit(False)))


def _activity_aggs() -> dict[str, Column]:
    return {
        "event_count": F.count(F.lit(1)),
        "avg_signal_dbm": int_mean("signal_strength_dbm"),
        "avg_throughput_down_mbps": exact_mean("throughput_mbps_down"),
        "avg_throughput_up_mbps": exact_mean("throughput_mbps_up"),
        "avg_connected_clients": int_mean("connected_clients"),
        "peak_connected_clients": F.max("connected_clients"),
        "reboot_count": _reboots(),
        "total_errors": F.sum(F.col("error_count").cast("bigint")),
        "poor_signal_events": F.count_if(F.col("signal_quality_bucket") == "POOR"),
    }


def device_health_daily(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per device and day: counts, health mean and range, signal, throughput, clients, faults."""
    a = _activity_aggs()
    out = silver.groupBy(*DAILY_KEY).agg(
        a["event_count"].alias("event_count"),
        exact_mean("health_score").alias("avg_health_score"),
        F.min("health_score").alias("min_health_score"),
        F.max("health_score").alias("max_health_score"),
        *[a[k].alias(k) for k in list(a)[1:]],
        F.count_if(F.col("signal_quality_bucket") == "UNUSABLE").alias("unusable_signal_events"),
    )
    return out.select(
        *DAILY_KEY,
        "event_count", "avg_health_score", "min_health_score", "max_health_score",
        "avg_signal_dbm", "avg_throughput_down_mbps", "avg_throughput_up_mbps",
        "avg_connected_clients", "peak_connected_clients", "reboot_count",
        F.coalesce(F.col("total_errors"), F.lit(0)).cast("bigint").alias("total_errors"),
        "poor_signal_events", "unusable_signal_events",
        _stamp(run_ts).alias("_processed_timestamp"),
    )


def device_activity_daily(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily device rollup without the health columns (the streaming-pipeline variant)."""
    a = _activity_aggs()
    out = silver.groupBy(*DAILY_KEY).agg(*[v.alias(k) for k, v in a.items()])
    return out.select(
        *DAILY_KEY,
        "event_count", "avg_signal_dbm", "avg_throughput_down_mbps", "avg_throughput_up_mbps",
        "avg_connected_clients", "peak_connected_clients", "reboot_count",
        F.coalesce(F.col("total_errors"), F.lit(0)).cast("bigint").alias("total_errors"),
        "poor_signal_events",
        _stamp(run_ts).alias("_processed_timestamp"),
    )


HEALTHY_SCORE = 70
HEALTHY_SIGNAL_DBM = -65
WINDOW_SECONDS = 300


def tenant_sla_hourly(
    silver: DataFrame, run_ts: dt.datetime | None = None, healthy_score: int = HEALTHY_SCORE
) -> DataFrame:
    """Per tenant and hour: active and healthy devices and the mean device health.

    A device-hour is healthy when its mean score reaches ``healthy_score``,
    tested exactly as ``sum >= healthy_score * count``. The first aggregation
    collapses a device's rows map-side, so a chatty device costs one row per
    partition in the shuffle.
    """
    per_device = silver.groupBy(*HOURLY_KEY, "device_id").agg(
        exact_sum("health_score").alias("s"), F.count(F.lit(1)).alias("n")
    )
    per_device = per_device.select(
        *HOURLY_KEY,
        (F.col("s") >= F.lit(healthy_score) * F.col("n")).alias("healthy"),
        (F.col("s") / F.col("n")).alias("mean"),
    )
    out = per_device.groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if("healthy").alias("healthy_devices"),
        F.avg("mean").cast("double").alias("avg_tenant_health_score"),
    )
    return out.select(
        *HOURLY_KEY,
        "active_devices", "healthy_devices", "avg_tenant_health_score",
        pct(F.col("healthy_devices"), F.col("active_devices"), 2).alias("healthy_device_pct"),
        _stamp(run_ts).alias("_processed_timestamp"),
    )


def tenant_signal_sla_hourly(
    silver: DataFrame, run_ts: dt.datetime | None = None, healthy_dbm: int = HEALTHY_SIGNAL_DBM
) -> DataFrame:
    """Per tenant and hour, devices whose mean signal reached ``healthy_dbm``.

    A device whose signals in the hour are all NULL is active but not healthy.
    """
    per_device = silver.groupBy(*HOURLY_KEY, "device_id").agg(
        F.sum(F.col("signal_strength_dbm").cast("bigint")).alias("s"),
        F.count("signal_strength_dbm").alias("n"),
    )
    healthy = (F.col("n") > 0) & (F.col("s") >= F.lit(healthy_dbm) * F.col("n"))
    out = per_device.groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if(healthy).alias("healthy_devices"),
    )
    return out.select(
        *HOURLY_KEY,
        "active_devices", "healthy_devices",
        pct(F.col("healthy_devices"), F.col("active_devices"), 2).alias("healthy_device_pct"),
        _stamp(run_ts).alias("_processed_timestamp"),
    )


def device_kpis_5min(
    silver: DataFrame, run_ts: dt.datetime | None = None, healthy_score: int = HEALTHY_SCORE
) -> DataFrame:
    """Per device and five minutes: events, mean health, signal and throughput, faults, and whether it was healthy.

    A window without any health score counts as not healthy. The table has no run time, so that a rerun gives equal rows.
    """
    seconds = F.unix_seconds("event_timestamp")
    window_start = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))
    scored = F.count("health_score")
    return silver.groupBy("tenant_id", "device_id", window_start.alias("window_start"), "event_date").agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean("health_score").alias("avg_health_score"),
        int_mean("signal_strength_dbm").alias("avg_signal_dbm"),
        exact_mean("throughput_mbps_down").alias("avg_throughput_down_mbps"),
        exact_mean("throughput_mbps_up").alias("avg_throughput_up_mbps"),
        _reboots().alias("reboot_count"),
        F.coalesce(F.sum(F.col("error_count").cast("bigint")), F.lit(0)).cast("bigint").alias("total_errors"),
        F.coalesce(exact_sum("health_score") >= F.lit(healthy_score) * scored, F.lit(False)).alias("is_healthy"),
    )


def network_performance_daily(
    silver: DataFrame, run_ts: dt.datetime | None = None, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per tenant and day: devices, download percentiles, signal mean and tail, bucket counts.

    Percentiles come from mergeable quantile sketches (``percentile_approx``),
    so a hot tenant-day never has to be sorted in one task. Devices are counted
    apart from them, which keeps one sketch per tenant and day.
    """
    day = ["tenant_id", "event_date"]
    devices = silver.select(*day, "device_id").distinct().groupBy(*[F.col(c).alias(f"_{c}") for c in day]).agg(
        F.count("device_id").alias("active_devices")
    )
    q = F.percentile_approx(
        "throughput_mbps_down", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy
    )
    out = silver.groupBy("tenant_id", "event_date").agg(
        q.alias("q"),
        int_mean("signal_strength_dbm").alias("avg_signal_dbm"),
        F.percentile_approx("signal_strength_dbm", 0.05, accuracy).alias("signal_dbm_p05"),
        F.count_if(F.col("signal_quality_bucket") == "EXCELLENT").alias("excellent_signal_events"),
        F.count_if(F.col("signal_quality_bucket") == "POOR").alias("poor_signal_events"),
    )
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day]
    return out.join(devices, same_day).select(
        "tenant_id", "event_date", "active_devices",
        F.col("q")[0].alias("throughput_down_p50_mbps"),
        F.col("q")[1].alias("throughput_down_p95_mbps"),
        F.col("q")[2].alias("throughput_down_p99_mbps"),
        "avg_signal_dbm", "signal_dbm_p05",
        "excellent_signal_events", "poor_signal_events",
        _stamp(run_ts).alias("_processed_timestamp"),
    )


def reboot_events(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every silver event flagged as following a reboot, with the device attributes."""
    return silver.filter(F.col("reboot_flag")).select(
        "tenant_id", "device_id", "event_date", "event_timestamp",
        "firmware_version", "device_model", "geo_region",
        _stamp(run_ts).alias("_processed_timestamp"),
    )


def p95_throughput(
    silver: DataFrame,
    as_of: dt.datetime | str,
    hours: int = 24,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """95th percentile download throughput per tenant over the ``hours`` before ``as_of``.

    The window is stated on ``event_timestamp`` and also on the ``event_date``
    partition column, so a date-partitioned silver table prunes to at most
    two or three date directories.
    """
    end = ts_lit(as_of)
    start_ts = as_timestamp(as_of) - dt.timedelta(hours=hours)
    recent = silver.filter(
        (F.col("event_date") >= start_ts.strftime("%Y-%m-%d"))
        & (F.col("event_timestamp") >= ts_lit(start_ts))
        & (F.col("event_timestamp") < end)
    )
    return recent.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("throughput_mbps_down", 0.95, accuracy).alias("p95_throughput_mbps_down"),
    )
