"""Device dimension jobs: snapshot, merge, daily replay, point-in-time join and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse import session
from meshpulse.operators import dimension
from meshpulse.plans.gold import silver_from_bronze
from meshpulse.schemas import DIM_COLUMNS, DIM_PARTITIONS, DIM_SCHEMA
from meshpulse.sources import lake
from meshpulse.sources.tables import read_table

# First and last event dates of a daily replay.
REPLAY_FIRST_DATE = dt.date(2026, 3, 2)
REPLAY_LAST_DATE = dt.date(2026, 3, 31)


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_dim").select(*DIM_COLUMNS)


def write_dimension(dim: DataFrame, path: str) -> DataFrame:
    """Replace the dimension table in one write (closes and inserts together)."""
    staged = dim.checkpoint()
    lake.replace_table(staged, path, DIM_PARTITIONS, cluster_by=["device_id", "valid_from"])
    return lake.read(dim.sparkSession, path, DIM_SCHEMA, DIM_PARTITIONS)


def load_dimension(spark: SparkSession, dim_path: str, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the dimension table at ``dim_path``; create it on first load."""
    if lake.exists(spark, dim_path):
        merged = dimension.merge_snapshot(lake.read(spark, dim_path, DIM_SCHEMA, DIM_PARTITIONS), snapshot.checkpoint())
    else:
        merged = snapshot.select(*DIM_COLUMNS)
    return write_dimension(merged, dim_path)


def device_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dimension source row per device from its latest silver event."""
    return dimension.latest_snapshot(silver_from_bronze(spark, tables_dir))


def device_latest_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: latest event time and last non-NULL value of each attribute."""
    return dimension.latest_attributes(silver_from_bronze(spark, tables_dir))


def scd2_device_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest snapshot into the stored dimension and write the result."""
    session.shared_root(spark)
    # The snapshot is one row per device; materialise it once for the merge.
    snapshot = dimension.latest_snapshot(silver_from_bronze(spark, tables_dir)).checkpoint()
    merged = dimension.merge_snapshot(_dim(spark, tables_dir), snapshot)
    return write_dimension(merged, f"{session.work_dir(spark, 'dim')}/device_dim")


def daily_snapshots(silver: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per device and event date in [first, last]: the day's latest attributes."""
    days = silver.filter(
        (F.col("event_date") >= first.isoformat()) & (F.col("event_date") <= last.isoformat())
    )
    return dimension.latest_snapshot(days, extra_keys=["event_date"])


def scd2_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history from merging each day's snapshot in date order, as one set-based merge."""
    session.shared_root(spark)
    # One row per device and day; materialised once for the merge.
    snaps = daily_snapshots(silver_from_bronze(spark, tables_dir), REPLAY_FIRST_DATE, REPLAY_LAST_DATE).checkpoint()
    merged = dimension.merge_snapshots(_dim(spark, tables_dir), snaps, order_col="event_date")
    return write_dimension(merged, f"{session.work_dir(spark, 'dim')}/device_dim")


def point_in_time_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver event with the dimension version valid at its time."""
    return dimension.point_in_time_attributes(silver_from_bronze(spark, tables_dir), _dim(spark, tables_dir))


def point_in_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, the share of silver events with no dimension version valid at their time."""
    return dimension.point_in_time_coverage(silver_from_bronze(spark, tables_dir), _dim(spark, tables_dir))


def device_dim_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose version history breaks the dimension's rules."""
    session.prepare(spark)
    return dimension.integrity_violations(_dim(spark, tables_dir))
