"""Customer-experience jobs over silver events and the device dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshpulse.operators import experience, gold
from meshpulse.plans.gold import silver_from_bronze
from meshpulse.plans.settings import AS_OF, SILENT_DAYS
from meshpulse.sources.tables import read_table


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current devices without a silver event in the last days."""
    silver = silver_from_bronze(spark, tables_dir)
    return experience.silent_devices(read_table(spark, tables_dir, "device_dim"), silver, AS_OF, SILENT_DAYS)


def firmware_health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean health and reboots per device, by tenant and firmware version."""
    return experience.firmware_health_trend(silver_from_bronze(spark, tables_dir))


def throughput_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days with less than half of the device's download throughput of the week before."""
    return experience.throughput_drops(gold.device_health_daily(silver_from_bronze(spark, tables_dir)))


def degraded_device_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device became degraded, for how many hours, and when it recovered."""
    return experience.degraded_device_episodes(silver_from_bronze(spark, tables_dir))


def tenant_kpis_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly customer-experience rollup per tenant."""
    return experience.tenant_kpis_weekly(silver_from_bronze(spark, tables_dir))
