"""Gold jobs: build the KPI tables from silver and write them partitioned by date and tenant."""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse import session
from meshpulse.functions.quality import ts_lit
from meshpulse.operators import gold
from meshpulse.operators.silver import silver_rows
from meshpulse.plans.settings import AS_OF, LATE_BATCH_CUTOFF
from meshpulse.schemas import GOLD_PARTITIONS
from meshpulse.sources import lake
from meshpulse.sources.tables import read_bronze

Builder = Callable[[DataFrame, dt.datetime | None], DataFrame]

# Gold tables of the batch job: builder and the columns files are clustered on.
BATCH_GOLD: dict[str, tuple[Builder, list[str]]] = {
    "device_health_daily": (gold.device_health_daily, ["device_id"]),
    "tenant_sla_hourly": (gold.tenant_sla_hourly, []),
    "reboot_events": (gold.reboot_events, ["device_id", "event_timestamp"]),
    "network_performance_daily": (gold.network_performance_daily, []),
}

# Gold tables kept by the streaming pipeline.
DECLARATIVE_GOLD: dict[str, tuple[Builder, list[str]]] = {
    "device_activity_daily": (gold.device_activity_daily, ["device_id"]),
    "tenant_signal_sla_hourly": (gold.tenant_signal_sla_hourly, []),
    "reboot_events": (gold.reboot_events, ["device_id", "event_timestamp"]),
}

# Gold tables kept within minutes of the event stream.
LIVE_GOLD: dict[str, tuple[Builder, list[str]]] = {
    "device_kpis_5min": (gold.device_kpis_5min, ["device_id", "window_start"]),
}

ALL_GOLD = BATCH_GOLD | DECLARATIVE_GOLD | LIVE_GOLD


def run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def silver_from_bronze(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Silver as one load of the whole bronze table (validated, deduplicated, enriched)."""
    session.prepare(spark)
    return silver_rows(read_bronze(spark, tables_dir), as_of, run_ts or run_time())


def write_gold(
    df: DataFrame,
    path: str,
    cluster_by: list[str],
    scope: DataFrame | None = None,
) -> None:
    """Write a gold table: whole-table replace, or replace of a partition scope."""
    if scope is None:
        lake.replace_table(df, path, GOLD_PARTITIONS, cluster_by)
    else:
        lake.replace_partitions(df, path, GOLD_PARTITIONS, scope, cluster_by)


def _build_and_write(spark: SparkSession, tables_dir: str, name: str, builders) -> DataFrame:
    run_ts = run_time()
    silver = silver_from_bronze(spark, tables_dir, AS_OF, run_ts)
    builder, cluster_by = builders[name]
    df = builder(silver, run_ts)
    path = f"{session.work_dir(spark, 'gold')}/{name}"
    write_gold(df, path, cluster_by)
    return lake.read(spark, path, df.schema, GOLD_PARTITIONS)


def device_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily device health rollup, written as a gold table clustered by device."""
    return _build_and_write(spark, tables_dir, "device_health_daily", BATCH_GOLD)


def tenant_sla_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of healthy devices per tenant, written as a gold table."""
    return _build_and_write(spark, tables_dir, "tenant_sla_hourly", BATCH_GOLD)


def network_performance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily throughput percentiles and signal per tenant, written as a gold table."""
    return _build_and_write(spark, tables_dir, "network_performance_daily", BATCH_GOLD)


def reboot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reboot events with device attributes, written as a gold table."""
    return _build_and_write(spark, tables_dir, "reboot_events", BATCH_GOLD)


def device_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily device activity without health columns (streaming-pipeline variant)."""
    return _build_and_write(spark, tables_dir, "device_activity_daily", DECLARATIVE_GOLD)


def tenant_signal_sla_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of devices with good mean signal per tenant."""
    return _build_and_write(spark, tables_dir, "tenant_signal_sla_hourly", DECLARATIVE_GOLD)


def p95_throughput_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th percentile download throughput per tenant over the last 24 hours."""
    silver = silver_from_bronze(spark, tables_dir)
    return gold.p95_throughput(silver, AS_OF, hours=24)


def refresh_gold_tables(
    silver: DataFrame,
    gold_dir: str,
    builders: dict[str, tuple[Builder, list[str]]] = BATCH_GOLD,
    run_ts: dt.datetime | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Rebuild each gold table from ``silver`` and return (table_name, rows, path).

    ``silver`` should be a stored table or a checkpoint: each builder reads it
    once. Rows are counted from the file footers of what was written.
    """
    spark = silver.sparkSession
    run_ts = run_ts or run_time()
    results = []
    for name, (builder, cluster_by) in builders.items():
        df, path = builder(silver, run_ts), f"{gold_dir}/{name}"
        write_gold(df, path, cluster_by, scope)
        written = lake.read_or_empty(spark, path, df.schema, GOLD_PARTITIONS)
        written = written if scope is None else lake.in_partitions(written, scope, GOLD_PARTITIONS)
        results.append((name, written.count(), path))
    return spark.createDataFrame(results, "table_name string, rows bigint, path string")


def gold_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly gold job: rebuild the four batch gold tables from all of silver.

    Silver is materialised once in the shared checkpoint folder and read by
    the four builders. Returns one row per table with the rows written.
    """
    run_ts = run_time()
    session.shared_root(spark)
    silver = silver_from_bronze(spark, tables_dir, AS_OF, run_ts).checkpoint()
    return refresh_gold_tables(silver, session.work_dir(spark, "gold"), BATCH_GOLD, run_ts)


# Rows that the partial replacement recomputes: daytime hours since mid March.
REPLACED_HOURS = "event_date >= '2026-03-15' AND event_hour BETWEEN 8 AND 17"


def gold_replace_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly table from early bronze, then replace only ``REPLACED_HOURS`` by rows from all of it."""
    session.prepare(spark)
    path = f"{session.work_dir(spark, 'gold')}/tenant_sla_hourly"
    bronze = read_bronze(spark, tables_dir)
    run_ts = run_time()
    early = silver_rows(bronze.filter(F.col("_ingest_timestamp") < ts_lit(LATE_BATCH_CUTOFF)), AS_OF, run_ts)
    write_gold(gold.tenant_sla_hourly(early, run_ts), path, [])
    new = gold.tenant_sla_hourly(silver_rows(bronze, AS_OF, run_ts), run_ts).filter(REPLACED_HOURS)
    lake.replace_where(new, path, GOLD_PARTITIONS, REPLACED_HOURS)
    return lake.read(spark, path, new.schema, GOLD_PARTITIONS)


__all__ = [
    "gold_replace_where",
    "device_health_daily",
    "tenant_sla_hourly",
    "network_performance_daily",
    "reboot_events",
    "device_activity_daily",
    "tenant_signal_sla_hourly",
    "p95_throughput_24h",
    "gold_batch_refresh",
    "refresh_gold_tables",
    "silver_from_bronze",
]
