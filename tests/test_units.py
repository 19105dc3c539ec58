"""Operator behaviour on small rows built here, odd rows included."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from meshpulse.functions import enrich, keys
from meshpulse.functions.quality import default_rules
from meshpulse.operators import dimension, quality, upsert
from meshpulse.operators.silver import enrich_to_silver, latest_delivery
from meshpulse.schemas import BRONZE_SCHEMA, DIM_SCHEMA

AS_OF = dt.datetime(2026, 4, 1)
T0 = dt.datetime(2026, 3, 10, 10, 30)


def bronze_row(**kw):
    base = dict(
        event_id="e1", tenant_id="tenant_a", device_id="dev_1", device_model="X1",
        firmware_version="3.14.2", event_timestamp=T0, signal_strength_dbm=-55,
        throughput_mbps_down=200.0, throughput_mbps_up=40.0, connected_clients=3,
        cpu_utilization_pct=20.0, memory_utilization_pct=40.0, channel_utilization_pct_2g=10.0,
        channel_utilization_pct_5g=8.0, uptime_seconds=1000, reboot_flag=False,
        error_codes=["ERR_DNS_FAIL"], geo_region="NA-East",
        _ingest_timestamp=T0 + dt.timedelta(minutes=1), _source_file="f", _ingest_date="2026-03-10",
    )
    base.update(kw)
    return tuple(base[f.name] for f in BRONZE_SCHEMA.fields)


def bronze(spark, *rows):
    return spark.createDataFrame(list(rows), BRONZE_SCHEMA)


@pytest.mark.parametrize(
    "sig,cpu,mem,down,up,score",
    [
        (-55, 20.0, 40.0, 200.0, 40.0, 68.0),
        (-30, 5.0, 10.0, 100.0, 80.0, 93.0),
        (-95, 99.0, 99.0, 100.0, 1.0, 4.6),
        (None, None, None, None, None, 50.0),
        (-55, 20.0, 40.0, 0.0, 40.0, 74.0),
        (-55, 20.0, 40.0, 200.0, None, 84.0),
        (-30, -50.0, 0.0, 100.0, 100.0, 110.0),
    ],
)
def test_health_score_vectors(spark, sig, cpu, mem, down, up, score):
    row = bronze_row(signal_strength_dbm=sig, cpu_utilization_pct=cpu, memory_utilization_pct=mem,
                     throughput_mbps_down=down, throughput_mbps_up=up)
    got = bronze(spark, row).select(enrich.health_score().alias("s")).first()["s"]
    assert got == score


def test_enrichments(spark):
    rows = [bronze_row(signal_strength_dbm=s, throughput_mbps_down=d, throughput_mbps_up=u, error_codes=e)
            for s, d, u, e in [(-45, 200.0, 50.0, ["a", None, "a"]), (-95, 0.0, 1.0, None),
                               (None, 200.0, None, [])]]
    out = enrich_to_silver(bronze(spark, *rows), AS_OF).orderBy("signal_quality_bucket").collect()
    by_bucket = {r["signal_quality_bucket"]: r for r in out}
    assert by_bucket["EXCELLENT"]["throughput_ratio"] == 0.25
    assert by_bucket["EXCELLENT"]["error_count"] == 3
    assert by_bucket["EXCELLENT"]["event_date"] == "2026-03-10" and by_bucket["EXCELLENT"]["event_hour"] == 10
    unusable = [r for r in out if r["signal_quality_bucket"] == "UNUSABLE"]
    assert len(unusable) == 2
    assert {r["error_count"] for r in unusable} == {0}
    assert {r["throughput_ratio"] for r in unusable} == {None}


def test_device_hashes(spark):
    df = spark.createDataFrame([("tenant_a", "dev_1", "X1", "3.14.2", "NA-East")],
                               "tenant_id string, device_id string, device_model string, firmware_version string, geo_region string")
    r = df.select(keys.device_sk().alias("sk"), keys.row_hash().alias("h")).first()
    assert r["sk"] == "805f9a2686d1284030fd27bcaec1689d55ee45dec8976064a2fe529374cdfd16"
    assert r["h"] == "e55b8608f261b04f4452f630a2338dbadb58cd3d97eb0b66d1b452be318f5de0"


def test_rules_edge_cases(spark):
    rows = [
        bronze_row(event_id="ok"),
        bronze_row(event_id="blank", device_id="  "),
        bronze_row(event_id="no_ts", event_timestamp=None),
        bronze_row(event_id="two_crit", device_id=None, tenant_id=None),
        bronze_row(event_id="edge_future", event_timestamp=AS_OF + dt.timedelta(minutes=5)),
        bronze_row(event_id="future", event_timestamp=AS_OF + dt.timedelta(minutes=5, microseconds=1)),
        bronze_row(event_id="warn_only", cpu_utilization_pct=150.0),
        bronze_row(event_id="empty_tenant", tenant_id=""),
        bronze_row(event_id="zero_signal", signal_strength_dbm=0),
    ]
    rules = default_rules(AS_OF)
    df = bronze(spark, *rows)
    q = {r["event_id"]: r["_dq_failed_rules"] for r in quality.quarantine_rows(df, rules).collect()}
    assert q == {
        "blank": ["device_id_not_null"],
        "no_ts": ["event_timestamp_not_null"],
        "two_crit": ["device_id_not_null", "tenant_id_not_null"],
        "future": ["event_timestamp_not_future"],
    }
    s = quality.quality_summary(df, rules).first().asDict()
    assert s == {"total": 9, "passed": 5, "quarantined": 4, "critical_failures": 4}
    v = {r["rule"]: r["violations"] for r in quality.rule_violations(df, rules).collect()}
    assert v["cpu_pct_in_range"] == 1 and len(v) == 9
    with pytest.raises(quality.CriticalQualityError):
        quality.critical_gate(s, True)
    quality.critical_gate(s, False)


def dim_row(device, model, valid_from, valid_to=None, current=True, tenant="tenant_a"):
    return (None, device, tenant, model, "1.0", "EU", valid_from, valid_to, current, None)


def with_hashes(df):
    return df.withColumn("device_sk", keys.device_sk()).withColumn("row_hash", keys.row_hash()).select(*[f.name for f in DIM_SCHEMA.fields])


def test_scd2_replay_equals_sequential_merges(spark):
    start = with_hashes(spark.createDataFrame(
        [dim_row("d1", "A", dt.datetime(2026, 1, 1)), dim_row("d2", "A", dt.datetime(2026, 3, 5)),
         dim_row("d4", "A", dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), False),
         dim_row("d4", "B", dt.datetime(2026, 2, 1))], DIM_SCHEMA))
    days = [
        [("d1", "B", 1), ("d2", "B", 1), ("d3", "A", 1)],
        [("d1", "A", 2), ("d2", "C", 2), ("d4", "B", 2)],
        [("d1", "A", 3), ("d3", "A", 3), ("d4", "A", 3)],
    ]
    snaps = []
    for i, day in enumerate(days):
        snaps.append(with_hashes(spark.createDataFrame(
            [dim_row(d, m, dt.datetime(2026, 3, h, 12)) for d, m, h in day], DIM_SCHEMA))
            .withColumn("event_date", F.lit(f"2026-03-0{i + 1}")))
    seq = start
    for s in snaps:
        seq = spark.createDataFrame(dimension.merge_snapshot(seq, s.drop("event_date")).collect(), DIM_SCHEMA)
    allsnaps = snaps[0].unionByName(snaps[1]).unionByName(snaps[2])
    replay = dimension.merge_snapshots(start, allsnaps, order_col="event_date")

    def key(r):
        return (r["device_id"], r["valid_from"], r["row_hash"])

    assert sorted(seq.collect(), key=key) == sorted(replay.collect(), key=key)
    again = dimension.merge_snapshot(replay, snaps[2].drop("event_date"))
    assert sorted(again.collect(), key=key) == sorted(replay.collect(), key=key)
    d1 = [r for r in replay.collect() if r["device_id"] == "d1"]
    assert len(d1) == 3 and sum(r["is_current"] for r in d1) == 1


def test_integrity_sweep_matches_pairs(spark):
    iv = [(1, 5), (2, 3), (3, 9), (5, None), (9, 9), (8, 4), (4, 4)]
    rows = [dim_row("d1", f"m{i}", dt.datetime(2026, 1, a), dt.datetime(2026, 1, b) if b else None, b is None)
            for i, (a, b) in enumerate(iv)]
    df = with_hashes(spark.createDataFrame(rows, DIM_SCHEMA))
    r = dimension.integrity_violations(df).first()

    def live(x):
        return x[1] is None or x[1] > x[0]

    def meets(x, y):
        def end(z):
            return float("inf") if z[1] is None else z[1]

        return x[0] < end(y) and y[0] < end(x)

    pairs = sum(1 for x, y in itertools.combinations(iv, 2) if live(x) and live(y) and meets(x, y))
    assert r["overlapping_pairs"] == pairs
    assert r["inverted_rows"] == 1 and r["current_rows"] == 1


def test_upsert_split_equals_one_load(spark):
    def t(m):
        return T0 + dt.timedelta(minutes=m)

    rows = [
        bronze_row(event_id="a", _ingest_timestamp=t(1)),
        bronze_row(event_id="a", _ingest_timestamp=t(10), event_timestamp=T0 + dt.timedelta(days=1)),
        bronze_row(event_id="b", _ingest_timestamp=t(2)),
        bronze_row(event_id="b", _ingest_timestamp=t(2)),
        bronze_row(event_id=None, _ingest_timestamp=t(3)),
        bronze_row(event_id=None, _ingest_timestamp=t(3)),
        bronze_row(event_id="c", _ingest_timestamp=t(11), signal_strength_dbm=500),
        bronze_row(event_id="c", _ingest_timestamp=t(4)),
        bronze_row(event_id="a", tenant_id="tenant_b", _ingest_timestamp=t(12)),
    ]
    rules = default_rules(AS_OF)

    def silver_of(rs):
        return latest_delivery(enrich_to_silver(quality.clean_rows(bronze(spark, *rs), rules), T0))

    one = silver_of(rows)
    first, second = [r for r in rows if r[18] < t(5)], [r for r in rows if r[18] >= t(5)]
    target = silver_of(first)
    merged = upsert.plan_upsert(target, silver_of(second))
    untouched = target.join(merged["touched"], ["event_date", "tenant_id"], "left_anti")
    after = untouched.unionByName(merged["rows"])
    cols = [c for c in one.columns if c != "_processed_timestamp"]
    def key(r):
        return tuple(str(x) for x in r)

    assert sorted(one.select(cols).collect(), key=key) == sorted(after.select(cols).collect(), key=key)
    # a (tenant_a, latest), b once, the NULL-id copy once, c (the rejected later
    # version leaves the passing one), a under tenant_b.
    assert one.count() == 5
    report = {(r["event_date"], r["tenant_id"]): r for r in upsert.touched_partition_report(target, silver_of(second)).collect()}
    assert report[("2026-03-10", "tenant_a")]["moved_out"] == 1
    assert report[("2026-03-11", "tenant_a")]["replacing"] == 1
    replay = upsert.plan_upsert(one, silver_of(rows))
    assert replay["incoming"].count() == 0
