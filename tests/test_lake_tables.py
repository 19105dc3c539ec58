"""Stored tables: empty and NULL tenants apart, retries, partial replacement, corrections and file listings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meshpulse.functions.quality import default_rules, with_signal_range
from meshpulse.operators import upsert
from meshpulse.operators import silver as silver_rules
from meshpulse.operators.silver import silver_rows
from meshpulse.plans import gold, maintenance, silver
from meshpulse.plans.settings import AS_OF
from meshpulse.schemas import BRONZE_PARTITIONS, BRONZE_SCHEMA, SILVER_PARTITIONS
from meshpulse.sources import lake
from meshpulse.sources.tables import read_bronze
from tests.conftest import data_dir
from tests.test_laws import SMALL, same_rows, scratch

TENANT_ROWS = [("2026-03-01", None, 1), ("2026-03-01", "", 2), ("2026-03-01", "~", 3), ("2026-03-01", "a/b", 4), ("2026-03-02", None, 5)]
TENANT_SCHEMA = "event_date string, tenant_id string, n int"


def tenants(spark, rows=TENANT_ROWS):
    return spark.createDataFrame(rows, TENANT_SCHEMA)


def test_empty_and_null_tenants_have_their_own_partitions(spark):
    path = f"{scratch()}/t"
    rows = tenants(spark)
    lake.append(rows, path, SILVER_PARTITIONS)
    assert same_rows(lake.read(spark, path, rows.schema, SILVER_PARTITIONS), rows)
    maintenance.erase_tenant(spark, path, rows.schema, "", SILVER_PARTITIONS)
    assert same_rows(lake.read(spark, path, rows.schema, SILVER_PARTITIONS), rows.filter("n <> 2"))


def test_replacing_a_null_partition_keeps_its_new_rows(spark):
    path = f"{scratch()}/t"
    rows = tenants(spark)
    lake.append(rows, path, SILVER_PARTITIONS)
    new = tenants(spark, [("2026-03-01", None, 9)])
    lake.replace_partitions(new, path, SILVER_PARTITIONS, rows.filter("tenant_id IS NULL"))
    left = sorted(r["n"] for r in lake.read(spark, path, rows.schema, SILVER_PARTITIONS).collect())
    assert left == [2, 3, 4, 9]


def test_tenant_filter_prunes_partitions(spark):
    path = f"{scratch()}/t"
    lake.append(tenants(spark), path, SILVER_PARTITIONS)
    one = lake.read(spark, path, tenants(spark).schema, SILVER_PARTITIONS).filter("tenant_id = 'a/b'")
    assert len(one.inputFiles()) >= 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and one.count() == 1


def test_replace_where(spark):
    path = f"{scratch()}/t"
    rows = tenants(spark)
    lake.append(rows, path, SILVER_PARTITIONS)
    new = tenants(spark, [("2026-03-01", "", 20), ("2026-03-03", "new", 30)])
    for _ in range(2):
        lake.replace_where(new, path, SILVER_PARTITIONS, "n IN (2, 5) OR n >= 20")
        left = sorted(r["n"] for r in lake.read(spark, path, rows.schema, SILVER_PARTITIONS).collect())
        assert left == [1, 3, 4, 20, 30]
    with pytest.raises(ValueError, match="condition"):
        lake.replace_where(new, path, SILVER_PARTITIONS, "n = 20")
    assert lake.read(spark, path, rows.schema, SILVER_PARTITIONS).count() == 5


def event(event_id, day, ingested, **more):
    """One made-up, valid reading."""
    values = {
        "event_id": event_id, "tenant_id": "t", "device_id": "d", "signal_strength_dbm": -50, "reboot_flag": True,
        "event_timestamp": dt.datetime(2026, 3, day, 12), "_ingest_timestamp": dt.datetime(2026, 3, ingested, 13),
        "_source_file": "f", "_ingest_date": f"2026-03-{ingested:02d}",
    } | more
    return tuple(values.get(f.name) for f in BRONZE_SCHEMA.fields)


def silver_files(spark, paths):
    files = lake.data_files(spark, paths.silver, silver.silver_schema(spark), SILVER_PARTITIONS).collect()
    return {day: {r["file_path"] for r in files if r["event_date"] == day} for day in {r["event_date"] for r in files}}


@pytest.mark.parametrize("few_keys", [upsert.FEW_KEYS, 0])
def test_a_load_rewrites_only_partitions_that_lose_rows(spark, monkeypatch, few_keys):
    monkeypatch.setattr(upsert, "FEW_KEYS", few_keys)
    paths = silver.LakePaths(scratch())
    first = [event("a", 5, 5), event("b", 5, 5), event("c", 6, 6), event(None, 6, 6)]
    second = [event("a", 7, 8), event("c", 6, 8, tenant_id="u"), event("d", 6, 8), event(None, 6, 8)]
    silver.load_silver(spark, spark.createDataFrame(first, BRONZE_SCHEMA), paths)
    before = silver_files(spark, paths)
    silver.load_silver(spark, spark.createDataFrame(second, BRONZE_SCHEMA), paths)
    after = silver_files(spark, paths)
    assert before["2026-03-06"] < after["2026-03-06"] and not before["2026-03-05"] & after["2026-03-05"]
    bronze = spark.createDataFrame(first + second, BRONZE_SCHEMA)
    assert same_rows(silver.read_silver(spark, paths), silver_rows(bronze, AS_OF))
    silver.upsert_silver(silver_rows(bronze, AS_OF).checkpoint(), paths)
    assert same_rows(silver.read_silver(spark, paths), silver_rows(bronze, AS_OF))


def test_stored_rows_stay_in_place_when_few_are_replaced(spark, monkeypatch):
    moved, gathered = [], lake.gathered
    monkeypatch.setattr(lake, "gathered", lambda df, cols: moved.append(df.count()) or gathered(df, cols))
    paths = silver.LakePaths(scratch())
    first = [event(str(n), 5, 5) for n in range(20)]
    second = [event("0", 5, 8, cpu_utilization_pct=1.0), event("1", 7, 8), event("new", 5, 8)]
    silver.load_silver(spark, spark.createDataFrame(first, BRONZE_SCHEMA), paths)
    assert max(moved) == 20
    moved.clear()
    silver.load_silver(spark, spark.createDataFrame(second, BRONZE_SCHEMA), paths)
    assert 0 < sum(moved) <= 3
    assert same_rows(silver.read_silver(spark, paths), silver_rows(spark.createDataFrame(first + second, BRONZE_SCHEMA), AS_OF))


@pytest.mark.parametrize("few_hashes", [silver_rules.FEW_HASHES, 0])
def test_only_repeated_events_are_compared_whole(spark, monkeypatch, few_hashes):
    compared, latest = [], silver_rules.latest_delivery
    monkeypatch.setattr(silver_rules, "FEW_HASHES", few_hashes)
    monkeypatch.setattr(silver_rules, "latest_delivery", lambda rows: compared.append(rows.count()) or latest(rows))
    rows = [event("a", 5, 5), event("a", 6, 7), event("b", 5, 5), event("b", 5, 5, tenant_id=None), event(None, 5, 5), event(None, 5, 5), event(None, 6, 5)]
    stored = silver_rules.enrich_to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA), AS_OF).checkpoint()
    assert same_rows(silver_rules.latest_delivery_of_stored(stored), latest(stored))
    assert compared == [4 if few_hashes else 7]


def test_catch_up_resumes_after_a_stop(spark):
    bronze = spark.createDataFrame([event(str(n), 1 + n, 1 + n) for n in range(5)], BRONZE_SCHEMA)
    paths = silver.LakePaths(scratch())
    silver.catch_up_silver(spark, bronze.filter("_ingest_date <= '2026-03-02'"), paths, hours_per_load=1)
    assert silver.current_cursor(spark, paths) == dt.datetime(2026, 3, 2, 13)
    assert silver.catch_up_silver(spark, bronze, paths, hours_per_load=2) == 3
    assert silver.read_silver(spark, paths).count() == 5
    assert spark.read.parquet(paths.cursors).select("cursor_ts").distinct().count() == 5


def test_reprocessed_quarantine_equals_a_load_under_the_new_rules(spark):
    bronze = read_bronze(spark, data_dir(SMALL))
    paths = silver.LakePaths(scratch())
    silver.load_silver(spark, bronze, paths)
    before = silver.read_quarantine(spark, paths).count()
    rules = with_signal_range(default_rules(AS_OF), -140, 20)
    released = silver.reprocess_quarantine(spark, paths, rules)
    assert released > 0 and silver.read_quarantine(spark, paths).count() == before - released
    expected = silver_rows(bronze, AS_OF, rules=rules)
    assert same_rows(silver.read_silver(spark, paths), expected)
    assert silver.reprocess_quarantine(spark, paths, rules) == 0


def test_released_rows_join_stored_files(spark):
    paths = silver.LakePaths(scratch())
    silver.load_silver(spark, spark.createDataFrame([event("a", 5, 5), event("b", 5, 5, signal_strength_dbm=10)], BRONZE_SCHEMA), paths)
    before = silver_files(spark, paths)
    assert silver.reprocess_quarantine(spark, paths, with_signal_range(default_rules(AS_OF), -140, 20)) == 1
    assert before["2026-03-05"] < silver_files(spark, paths)["2026-03-05"]
    assert sorted(r["event_id"] for r in silver.read_silver(spark, paths).collect()) == ["a", "b"]


def test_gold_has_followed_silver_after_an_incremental_refresh(spark):
    health = silver.gold_incremental_refresh(spark, data_dir(SMALL))
    paths = silver.LakePaths(health.inputFiles()[0].split("/gold/")[0])
    assert silver.follow_silver(spark, paths) == 0


def test_inventory_counts_every_stored_row(spark):
    files = maintenance.stored_table_inventory(spark, data_dir(SMALL))
    totals = dict(files.groupBy("table_name").agg(F.sum("record_count")).collect())
    assert totals["bronze.raw_telemetry"] == read_bronze(spark, data_dir(SMALL)).count()
    assert files.filter("num_files < 1 OR size_bytes <= 0 OR record_count < 1").isEmpty()
    missing = {"absent": ("/nowhere/absent", BRONZE_SCHEMA, BRONZE_PARTITIONS)}
    assert maintenance.stored_files(spark, missing).isEmpty()
