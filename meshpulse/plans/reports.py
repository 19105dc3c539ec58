"""Monitoring and report jobs over the bronze, quarantine, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshpulse import session
from meshpulse.functions.quality import default_rules
from meshpulse.operators import gold, monitoring, quality, reports
from meshpulse.plans.gold import run_time, silver_from_bronze
from meshpulse.plans.settings import (
    AS_OF,
    GOLD_WINDOW_DAYS,
    INGEST_WINDOW_HOURS,
    NOISY_WINDOW_HOURS,
    REPORT_TENANT,
    SILVER_WINDOW_DAYS,
)
from meshpulse.sources.tables import read_bronze, read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_bronze(spark, tables_dir)


# --- bronze monitoring -------------------------------------------------------

def ingest_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: bronze volume, devices and time range over the last day of ingest."""
    return monitoring.ingest_freshness(_bronze(spark, tables_dir), AS_OF, INGEST_WINDOW_HOURS)


def ingest_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: ingest lag mean, percentiles and maximum over the last day of ingest."""
    return monitoring.ingest_lag_distribution(_bronze(spark, tables_dir), AS_OF, INGEST_WINDOW_HOURS)


def dq_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row count of the four most common faults among recent bronze rows."""
    return monitoring.dq_preview(_bronze(spark, tables_dir), AS_OF, INGEST_WINDOW_HOURS)


def noisy_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants ranked by last-hour volume, flagging any above half of it."""
    return monitoring.noisy_tenants(_bronze(spark, tables_dir), AS_OF, NOISY_WINDOW_HOURS)


def tenant_freshness_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered tenant: share of the last day's events ingested within its SLA."""
    tenants = read_table(spark, tables_dir, "tenants")
    return monitoring.tenant_freshness_sla(_bronze(spark, tables_dir), tenants, AS_OF, INGEST_WINDOW_HOURS)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and event date: rows that landed after their event day."""
    return monitoring.late_arrival_report(_bronze(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: repeated deliveries, identical or conflicting."""
    return monitoring.duplicate_delivery_report(_bronze(spark, tables_dir))


def event_id_tenant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids seen under more than one tenant value."""
    return monitoring.event_id_tenant_collisions(_bronze(spark, tables_dir))


# --- quality -------------------------------------------------------------------

def dq_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each of the nine graded rules over all bronze rows."""
    return quality.rule_violations(_bronze(spark, tables_dir), default_rules(AS_OF))


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation result: total, passed, quarantined, CRITICAL violations."""
    return quality.quality_summary(_bronze(spark, tables_dir), default_rules(AS_OF))


def dq_threshold_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation rates against configured limits."""
    return quality.threshold_check(_bronze(spark, tables_dir), default_rules(AS_OF))


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows failing a blocking rule, with the failed rule names."""
    return quality.quarantine_rows(_bronze(spark, tables_dir), default_rules(AS_OF), run_time())


# --- silver monitoring ---------------------------------------------------------

def device_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices reporting per day and tenant over the last week."""
    return monitoring.device_coverage_daily(silver_from_bronze(spark, tables_dir), AS_OF, SILVER_WINDOW_DAYS)


def signal_quality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tenant and signal bucket over the last week."""
    return monitoring.signal_quality_distribution(
        silver_from_bronze(spark, tables_dir), AS_OF, SILVER_WINDOW_DAYS
    )


# --- gold reports --------------------------------------------------------------

def firmware_reboot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reboots per tenant and firmware over the last 30 days."""
    reboots = gold.reboot_events(silver_from_bronze(spark, tables_dir))
    return monitoring.firmware_reboot_counts(reboots, AS_OF, GOLD_WINDOW_DAYS)


def tenant_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tenant's hourly SLA rows over the last 30 days."""
    sla = gold.tenant_sla_hourly(silver_from_bronze(spark, tables_dir), run_time())
    return reports.tenant_sla_report(sla, REPORT_TENANT, AS_OF, GOLD_WINDOW_DAYS)


def worst_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenant's 50 least healthy devices over the last week."""
    daily = gold.device_health_daily(silver_from_bronze(spark, tables_dir), run_time())
    return reports.worst_devices(daily, REPORT_TENANT, AS_OF, SILVER_WINDOW_DAYS)


def reboot_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days with more than three reboots over the last 30 days."""
    daily = gold.device_health_daily(silver_from_bronze(spark, tables_dir), run_time())
    return reports.reboot_storms(daily, AS_OF, GOLD_WINDOW_DAYS)


def throughput_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tenant's daily throughput percentiles over the last 30 days."""
    net = gold.network_performance_daily(silver_from_bronze(spark, tables_dir), run_time())
    return reports.throughput_trend(net, REPORT_TENANT, AS_OF, GOLD_WINDOW_DAYS)


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of every bronze row that passes the blocking rules (no dedup)."""
    from meshpulse.operators.silver import enrich_to_silver

    bronze = _bronze(spark, tables_dir)
    return enrich_to_silver(quality.clean_rows(bronze, default_rules(AS_OF)), run_time())
