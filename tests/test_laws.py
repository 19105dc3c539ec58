"""Laws of the writing and streaming jobs: reruns, splits, restarts and rewrites."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from meshpulse.plans import dimension as dim_jobs
from meshpulse.plans import gold as gold_jobs
from meshpulse.plans import maintenance, silver
from meshpulse.plans.gold import silver_from_bronze
from meshpulse.schemas import BRONZE_COLUMNS, DIM_COLUMNS, SILVER_COLUMNS
from meshpulse.sources import lake
from meshpulse.sources.tables import read_bronze, read_table
from tests.conftest import data_dir

SMALL = "sf0.001"


def same_rows(a, b, drop=("_processed_timestamp",)):
    cols = [c for c in a.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).isEmpty() and b.select(cols).exceptAll(a.select(cols)).isEmpty()


def scratch() -> str:
    return tempfile.mkdtemp(prefix="meshpulse-law-")


def write_landing_files(lines_pdf, root: str) -> None:
    """Lay landing lines out as files with their arrival time as modification time."""
    for path, grp in lines_pdf.drop_duplicates(["file_path", "line_no"]).groupby("file_path"):
        target = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(grp.sort_values("line_no")["line"]) + "\n")
        ts = grp["arrived_at"].iloc[0].timestamp()
        os.utime(target, (ts, ts))


def test_split_incremental_loads_equal_one_load(spark):
    bronze = read_bronze(spark, data_dir(SMALL))
    cut = F.col("_ingest_timestamp") < F.lit(dt.datetime(2026, 3, 18, tzinfo=dt.timezone.utc))
    split, whole = silver.LakePaths(scratch()), silver.LakePaths(scratch())
    silver.load_silver(spark, bronze.filter(cut), split)
    silver.load_silver(spark, bronze, split)
    assert silver.load_silver(spark, bronze, split) == 0
    silver.load_silver(spark, bronze, whole)
    assert same_rows(silver.read_silver(spark, split), silver.read_silver(spark, whole))
    q_split = silver.read_quarantine(spark, split).drop("_quarantined_at")
    q_whole = silver.read_quarantine(spark, whole).drop("_quarantined_at")
    assert same_rows(q_split, q_whole, drop=())


def test_incremental_gold_refresh_equals_full_rebuild(spark):
    refreshed = silver.gold_incremental_refresh(spark, data_dir(SMALL))
    full = gold_jobs.device_health_daily(spark, data_dir(SMALL))
    assert same_rows(refreshed, full)


def test_backfill_is_idempotent_and_scoped(spark):
    bronze = read_bronze(spark, data_dir(SMALL))
    paths = silver.LakePaths(scratch())
    silver.load_silver(spark, bronze, paths)
    before = spark.createDataFrame(silver.read_silver(spark, paths).collect(), silver.read_silver(spark, paths).schema)
    silver.backfill_silver(spark, bronze, paths, "2026-03-10", "2026-03-12")
    once = spark.createDataFrame(silver.read_silver(spark, paths).collect(), before.schema)
    silver.backfill_silver(spark, bronze, paths, "2026-03-10", "2026-03-12")
    twice = silver.read_silver(spark, paths)
    assert same_rows(once, twice)
    outside = "event_date < '2026-03-10' OR event_date > '2026-03-12'"
    assert same_rows(before.filter(outside), once.filter(outside), drop=())
    dry = silver.backfill_silver(spark, bronze, paths, "2026-03-10", "2026-03-12", dry_run=True)
    assert dry.agg(F.sum("rows")).first()[0] == once.filter("event_date BETWEEN '2026-03-10' AND '2026-03-12'").count()


def test_compaction_and_clustering_keep_rows(spark):
    compacted = maintenance.compact_table(spark, data_dir(SMALL))
    assert same_rows(compacted, read_bronze(spark, data_dir(SMALL)), drop=())
    clustered = maintenance.cluster_table(spark, data_dir(SMALL))
    assert same_rows(clustered, silver_from_bronze(spark, data_dir(SMALL)))


def test_daily_replay_equals_sequential_merges(spark):
    tables = data_dir(SMALL)
    s = silver_from_bronze(spark, tables).checkpoint()
    snaps = dim_jobs.daily_snapshots(s, dim_jobs.REPLAY_FIRST_DATE, dim_jobs.REPLAY_LAST_DATE).checkpoint()
    dim_path = f"{scratch()}/device_dim"
    dim_jobs.write_dimension(read_table(spark, tables, "device_dim").select(*DIM_COLUMNS), dim_path)
    # One load per day, as the daily job runs: each merge reads the stored table.
    for day in sorted(r["event_date"] for r in snaps.select("event_date").distinct().collect()):
        seq = dim_jobs.load_dimension(spark, dim_path, snaps.filter(F.col("event_date") == day).drop("event_date"))
    replay = dim_jobs.scd2_daily_replay(spark, tables)
    assert same_rows(seq, replay, drop=())


def test_silver_columns_and_bronze_columns_are_stable(spark):
    assert silver.read_silver(spark, silver.LakePaths(scratch())).columns == SILVER_COLUMNS
    assert read_bronze(spark, data_dir(SMALL)).columns == BRONZE_COLUMNS


def test_retention_and_erasure_across_layers(spark):
    tables = data_dir(SMALL)
    bronze = read_bronze(spark, tables)
    root = scratch()
    paths = silver.LakePaths(root)
    bronze_path = f"{root}/bronze/raw_telemetry"
    lake.append(bronze, bronze_path, ["_ingest_date", "tenant_id"])
    silver.load_silver(spark, bronze, paths, quarantine_stamp="_ingest_timestamp")
    gold_jobs.refresh_gold_tables(silver.read_silver(spark, paths).checkpoint(), paths.gold, gold_jobs.ALL_GOLD)
    dim_path = f"{root}/device_dim"
    dim_jobs.write_dimension(read_table(spark, tables, "device_dim").select(*DIM_COLUMNS), dim_path)

    before_silver = silver.read_silver(spark, paths).checkpoint()
    maintenance.purge_lake(spark, root, bronze_path, days={"bronze": 14, "quarantine": 10, "silver": 20, "gold": 20})
    after_silver = silver.read_silver(spark, paths)
    assert same_rows(after_silver, before_silver.filter("event_date >= '2026-03-12'"))
    q = silver.read_quarantine(spark, paths)
    assert q.filter("_quarantined_at < timestamp'2026-03-22 00:00:00'").isEmpty() and not q.isEmpty()
    b = lake.read(spark, bronze_path, bronze.schema, ["_ingest_date", "tenant_id"])
    assert same_rows(b, bronze.filter("_ingest_date >= '2026-03-18'"), drop=())

    maintenance.erase_tenant_everywhere(spark, root, "tenant_c", bronze_path, dim_path)
    assert silver.read_silver(spark, paths).filter("tenant_id = 'tenant_c'").isEmpty()
    assert same_rows(silver.read_silver(spark, paths), after_silver.filter("tenant_id <> 'tenant_c'"))
    assert lake.read(spark, dim_path, dim_jobs.DIM_SCHEMA, ["tenant_id"]).filter("tenant_id = 'tenant_c'").isEmpty()
    gold_daily = lake.read(spark, f"{paths.gold}/device_health_daily", maintenance.gold_schema(spark, "device_health_daily"), ["event_date", "tenant_id"])
    assert gold_daily.filter("tenant_id = 'tenant_c'").isEmpty() and not gold_daily.isEmpty()
    activity = lake.read(spark, f"{paths.gold}/device_activity_daily", maintenance.gold_schema(spark, "device_activity_daily"), ["event_date", "tenant_id"])
    assert activity.filter("tenant_id = 'tenant_c' OR event_date < '2026-03-12'").isEmpty() and not activity.isEmpty()
