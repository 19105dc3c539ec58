"""Silver enrichments: time parts, signal bucket, throughput ratio, error count, health score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts: str = "event_timestamp") -> Column:
    """``yyyy-MM-dd`` of the timestamp (the session time zone must be UTC)."""
    return F.date_format(F.col(ts), "yyyy-MM-dd")


def event_hour(ts: str = "event_timestamp") -> Column:
    return F.hour(F.col(ts))


def signal_quality_bucket(col: str = "signal_strength_dbm") -> Column:
    """EXCELLENT >= -50 > GOOD >= -60 > FAIR >= -70 > POOR >= -80 > UNUSABLE; NULL is UNUSABLE."""
    c = F.col(col)
    return (
        F.when(c >= -50, "EXCELLENT")
        .when(c >= -60, "GOOD")
        .when(c >= -70, "FAIR")
        .when(c >= -80, "POOR")
        .otherwise("UNUSABLE")
    )


def throughput_ratio(up: str = "throughput_mbps_up", down: str = "throughput_mbps_down") -> Column:
    """``round(up / down, 4)`` for a positive download, else NULL."""
    return F.when(F.col(down) > 0, F.round(F.col(up) / F.col(down), 4))


def error_count(col: str = "error_codes") -> Column:
    """Number of list elements, NULL elements and repeats included; 0 for a NULL list."""
    return F.coalesce(F.size(F.col(col)), F.lit(0)).cast("int")


def health_score() -> Column:
    """Weighted 0-100 device health score.

    Signal weighs 40%, CPU headroom, memory headroom and the upload/download
    ratio 20% each. A part whose input is NULL scores a neutral 50; a zero
    download is neutral too, and a missing upload with a positive download
    scores 100. CPU and memory parts have no upper clamp.
    """
    dbm = F.col("signal_strength_dbm")
    cpu = F.col("cpu_utilization_pct")
    mem = F.col("memory_utilization_pct")
    down = F.col("throughput_mbps_down")
    up = F.col("throughput_mbps_up")

    signal_part = F.when(dbm.isNull(), F.lit(50)).otherwise(
        F.least(F.lit(100), F.greatest(F.lit(0), (dbm + 100) * 2))
    )
    cpu_part = F.when(cpu.isNull(), F.lit(50.0)).otherwise(F.greatest(F.lit(0.0), 100 - cpu))
    mem_part = F.when(mem.isNull(), F.lit(50.0)).otherwise(F.greatest(F.lit(0.0), 100 - mem))
    ratio_part = (
        F.when(down.isNull() | (down == 0), F.lit(50.0))
        .when(up.isNull(), F.lit(100.0))
        .otherwise(F.least(F.lit(100.0), F.greatest(F.lit(0.0), up / down * 100)))
    )
    total = (
        signal_part.cast("double") * 0.40
        + cpu_part * 0.20
        + mem_part * 0.20
        + ratio_part * 0.20
    )
    return F.round(total, 2)
