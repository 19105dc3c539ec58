"""Operational monitoring of the bronze, quarantine and silver tables.

Every window is anchored on an explicit ``as_of`` instant rather than the
clock, so a report can be rerun for any past moment and gives the same answer.
Windows on a partition column (``_ingest_date`` or ``event_date``) are stated
on that column as well, so a partitioned table prunes its directories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshpulse.functions.quality import FUTURE_TOLERANCE, as_timestamp, ts_lit
from meshpulse.operators.gold import PERCENTILE_ACCURACY, pct
from meshpulse.operators.quality import FAILED_RULES_COLUMN
from meshpulse.schemas import RAW_COLUMNS


def _since(as_of: dt.datetime | str, delta: dt.timedelta) -> dt.datetime:
    return as_timestamp(as_of) - delta


def ingest_window(
    bronze: DataFrame, as_of: dt.datetime | str, hours: int = 24, upper: bool = False
) -> DataFrame:
    """Bronze rows ingested in the ``hours`` before ``as_of`` (no upper bound unless asked).

    The same bound on ``_ingest_date`` lets a table partitioned by ingest date
    skip older partitions.
    """
    start = _since(as_of, dt.timedelta(hours=hours))
    cond = (F.col("_ingest_date") >= start.strftime("%Y-%m-%d")) & (
        F.col("_ingest_timestamp") >= ts_lit(start)
    )
    if upper:
        cond = cond & (F.col("_ingest_timestamp") < ts_lit(as_of))
    return bronze.filter(cond)


def date_window(df: DataFrame, as_of: dt.datetime | str, days: int, col: str = "event_date") -> DataFrame:
    """Rows whose ``yyyy-MM-dd`` date column is on or after as_of's date minus ``days``."""
    start = (as_timestamp(as_of).date() - dt.timedelta(days=days)).isoformat()
    return df.filter(F.col(col) >= start)


def ingest_freshness(bronze: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Per stored tenant value: volume, devices, event and ingest time range."""
    return ingest_window(bronze, as_of, hours).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
        F.min("_ingest_timestamp").alias("earliest_ingest"),
        F.max("_ingest_timestamp").alias("latest_ingest"),
    )


def _epoch_seconds(col: str) -> Column:
    return F.unix_seconds(F.col(col))


def ingest_lag_distribution(
    bronze: DataFrame, as_of: dt.datetime | str, hours: int = 24, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per stored tenant value: mean, p50/p95/p99 (sketched) and max of ingest lag in seconds."""
    lag = (_epoch_seconds("_ingest_timestamp") - _epoch_seconds("event_timestamp")).alias("lag")
    lags = ingest_window(bronze, as_of, hours).filter(F.col("event_timestamp").isNotNull()).select(
        "tenant_id", lag
    )
    q = F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    out = lags.groupBy("tenant_id").agg(
        (F.sum("lag").cast("double") / F.count(F.lit(1))).alias("avg_lag_sec"),
        q.alias("q"),
        F.max("lag").alias("max_lag_sec"),
    )
    return out.select(
        "tenant_id", "avg_lag_sec",
        F.col("q")[0].cast("bigint").alias("p50_lag_sec"),
        F.col("q")[1].cast("bigint").alias("p95_lag_sec"),
        F.col("q")[2].cast("bigint").alias("p99_lag_sec"),
        F.col("max_lag_sec").cast("bigint"),
    )


def dq_preview(bronze: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """One row: recent bronze rows showing the four most common faults."""
    horizon = ts_lit(as_timestamp(as_of) + FUTURE_TOLERANCE)
    sig = F.col("signal_strength_dbm")
    return ingest_window(bronze, as_of, hours).agg(
        F.count_if(F.col("device_id").isNull()).alias("null_device_id"),
        F.count_if(F.col("event_timestamp") > horizon).alias("future_timestamp"),
        F.count_if((sig < -120) | (sig > 0)).alias("signal_out_of_range"),
        F.count_if(F.col("throughput_mbps_down") < 0).alias("negative_throughput"),
    )


def noisy_tenants(
    bronze: DataFrame, as_of: dt.datetime | str, hours: int = 1, noisy_share: float = 0.5
) -> DataFrame:
    """Tenants ranked by volume in the last hour; flags a share above ``noisy_share``.

    The ranking window runs over one row per tenant, so it is tiny whatever the
    event volume.
    """
    counts = ingest_window(bronze, as_of, hours, upper=True).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    everything = Window.partitionBy()
    total = F.sum("event_count").over(everything)
    share = (F.col("event_count") / total).alias("share")
    return counts.select(
        "tenant_id",
        "event_count",
        share,
        (share > noisy_share).alias("is_noisy"),
        F.rank().over(Window.orderBy(F.col("event_count").desc())).alias("rank"),
    )


def tenant_freshness_sla(
    bronze: DataFrame, tenants: DataFrame, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """Per tenant with an agreed delay: share of recent events ingested within it.

    The tenant register is joined without a hint: Spark broadcasts it only
    when its measured size is under the broadcast threshold, and shuffles
    otherwise.
    """
    recent = ingest_window(bronze, as_of, hours).filter(F.col("event_timestamp").isNotNull())
    lag_us = F.unix_micros(F.col("_ingest_timestamp")) - F.unix_micros(F.col("event_timestamp"))
    agreed = tenants.filter(F.col("sla_minutes").isNotNull()).select("tenant_id", "sla_minutes")
    per_tenant = (
        recent.join(agreed, "tenant_id")
        .groupBy("tenant_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(lag_us <= F.col("sla_minutes").cast("bigint") * 60_000_000).alias("on_time_events"),
        )
    )
    out = agreed.join(per_tenant, "tenant_id", "left")
    n = F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint")
    on_time = F.coalesce(F.col("on_time_events"), F.lit(0)).cast("bigint")
    return out.select(
        "tenant_id",
        "sla_minutes",
        n.alias("event_count"),
        on_time.alias("on_time_events"),
        F.when(n > 0, pct(on_time, n, 2)).alias("on_time_pct"),
    )


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per stored tenant and event date: rows landed after their event day, and how late."""
    rows = bronze.filter(F.col("event_timestamp").isNotNull()).select(
        "tenant_id",
        F.to_date(F.col("event_timestamp")).alias("d"),
        F.to_date(F.col("_ingest_date")).alias("ingest_d"),
        "_ingest_timestamp",
    )
    late = F.col("ingest_d") > F.col("d")
    out = rows.groupBy("tenant_id", "d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff(F.col("ingest_d"), F.col("d")))).alias("max_delay_days"),
        F.max("_ingest_timestamp").alias("last_ingest"),
    )
    return out.select(
        "tenant_id",
        F.date_format(F.col("d"), "yyyy-MM-dd").alias("event_date"),
        "rows", "late_rows",
        F.col("max_delay_days").cast("int"),
        "last_ingest",
    )


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Per stored tenant value: repeated deliveries, split into identical and conflicting.

    One pass: rows are reduced per (tenant_id, event_id), rows without an
    event_id forming one group per tenant, to a count and the least and
    greatest raw row (as a struct). A key conflicts exactly when those two
    differ; struct comparison treats NULL fields as equal and compares lists
    element by element. The aggregation is partial before the shuffle, so a
    hot key is combined map-side and no key's rows are gathered in one place.
    """
    keyed = F.col("event_id").isNotNull()
    raw = F.when(keyed, F.struct(*[F.col(c) for c in RAW_COLUMNS]))
    per_key = bronze.groupBy("tenant_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(raw).alias("lo"), F.max(raw).alias("hi")
    )
    out = per_key.groupBy("tenant_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("null_event_ids"),
        F.count_if(keyed).alias("distinct_events"),
        F.count_if(keyed & (F.col("n") >= 2)).alias("repeated_events"),
        F.count_if(keyed & ~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting_events"),
    )
    return out.select(
        "tenant_id", "rows", "null_event_ids",
        F.col("distinct_events").cast("bigint"),
        F.col("repeated_events").cast("bigint"),
        (F.col("rows") - F.col("null_event_ids") - F.col("distinct_events")).cast("bigint").alias("extra_rows"),
        F.col("conflicting_events").cast("bigint"),
    )


def event_id_tenant_collisions(bronze: DataFrame) -> DataFrame:
    """Event ids delivered under two or more distinct tenant values.

    Rows are first reduced to distinct (event_id, tenant_id) pairs, so the
    tenant list of an id holds at most one entry per tenant.
    """
    pairs = (
        bronze.filter(F.col("event_id").isNotNull() & F.col("tenant_id").isNotNull())
        .groupBy("event_id", "tenant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tenant_count"),
        F.sort_array(F.collect_list("tenant_id")).alias("tenants"),
        F.sum("n").alias("rows"),
    )
    return out.filter(F.col("tenant_count") >= 2)


def quarantine_trend(quarantine: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Quarantined rows per UTC day and stored tenant value over the last ``days``."""
    start = ts_lit(_since(as_of, dt.timedelta(days=days)))
    return (
        quarantine.filter(F.col("_quarantined_at") >= start)
        .groupBy(F.to_date(F.col("_quarantined_at")).alias("date"), "tenant_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_violated_rules(quarantine: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Blocking rules ranked by how many recently quarantined rows failed them."""
    start = ts_lit(_since(as_of, dt.timedelta(days=days)))
    counts = (
        quarantine.filter(F.col("_quarantined_at") >= start)
        .select(F.explode(FAILED_RULES_COLUMN).alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        "rule", "count", F.rank().over(Window.orderBy(F.col("count").desc())).alias("rank")
    )


def quarantine_pct_by_tenant(
    silver: DataFrame, quarantine: DataFrame, as_of: dt.datetime | str, days: int = 7, full: bool = False
) -> DataFrame:
    """Per tenant: recent silver and quarantined row counts and the quarantined share.

    By default only tenants with silver rows in the window are listed, so a
    tenant whose rows were all rejected is absent; ``full=True`` lists those
    tenants too (silver_rows 0, share 100). Both sides are counted per tenant
    before the join, which sees one row per tenant.
    """
    start = ts_lit(_since(as_of, dt.timedelta(days=days)))
    s = silver.filter(F.col("_processed_timestamp") >= start).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    q = quarantine.filter(F.col("_quarantined_at") >= start).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("quarantined_rows")
    )
    if full:
        out = s.join(q, s["tenant_id"].eqNullSafe(q["tenant_id"]), "full").select(
            F.coalesce(s["tenant_id"], q["tenant_id"]).alias("tenant_id"), "silver_rows", "quarantined_rows"
        )
    else:
        out = s.join(q, "tenant_id", "left")
    sn = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    qn = F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "tenant_id",
        sn.alias("silver_rows"),
        qn.alias("quarantined_rows"),
        pct(qn, sn + qn, 3).alias("quarantine_pct"),
    ).orderBy(F.col("quarantine_pct").desc(), "tenant_id")


def device_coverage_daily(silver: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Distinct reporting devices per event date and tenant over the last week."""
    return date_window(silver, as_of, days).groupBy("event_date", "tenant_id").agg(
        F.count_distinct("device_id").alias("unique_devices")
    )


def signal_quality_distribution(silver: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Rows per tenant and signal quality bucket over the last week."""
    return date_window(silver, as_of, days).groupBy("tenant_id", "signal_quality_bucket").agg(
        F.count(F.lit(1)).alias("count")
    )


def firmware_reboot_counts(reboots: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Reboots per tenant and firmware version over the last ``days`` (a count, not a rate)."""
    return (
        date_window(reboots, as_of, days)
        .groupBy("tenant_id", "firmware_version")
        .agg(F.count(F.lit(1)).alias("reboot_count"))
        .orderBy(F.col("reboot_count").desc(), "tenant_id", "firmware_version")
    )


def silver_gaps(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ingest hour and tenant, expected silver rows that ``stored`` lacks or holds in an older version.

    Rows without an event id have no key; one is missing when no stored row has
    the same content.
    """
    content = [c for c in expected.columns if c != "_processed_timestamp"]
    key = ["tenant_id", "event_id"]
    held = stored.filter(F.col("event_id").isNotNull()).select(*key, F.col("_source_ingest_ts").alias("_held_ts"))
    keyed = expected.filter(F.col("event_id").isNotNull()).join(held, key, "left").select(
        "tenant_id", "_source_ingest_ts",
        F.col("_held_ts").isNull().alias("missing"),
        F.coalesce(F.col("_held_ts") < F.col("_source_ingest_ts"), F.lit(False)).alias("outdated"),
    )
    unkeyed = expected.filter(F.col("event_id").isNull()).select(*content).exceptAll(
        stored.filter(F.col("event_id").isNull()).select(*content)
    ).select("tenant_id", "_source_ingest_ts", F.lit(True).alias("missing"), F.lit(False).alias("outdated"))
    return (
        keyed.unionByName(unkeyed).filter("missing OR outdated")
        .groupBy(F.date_trunc("hour", "_source_ingest_ts").alias("ingest_hour"), "tenant_id")
        .agg(F.count_if("missing").alias("missing_events"), F.count_if("outdated").alias("outdated_events"))
    )
