"""Silver-derived jobs against DuckDB reference SQL, on every column SQL can state."""


import duckdb
import numpy as np
import pytest

from meshpulse.plans import  gold, reports, silver
from meshpulse.plans.reference import silver_reference_sql
from tests.compare import TABLES
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01"]


def duck_with_silver(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW enriched AS {silver_reference_sql()['enriched']}")
    con.execute(f"CREATE VIEW silver AS {silver_reference_sql()['silver']}")
    return con


# The odd tables hold deliveries of one key at the same ingest time with
# different content; which one silver keeps is open, so whole silver tables
# are compared on the regular scales only. One such pair reports two firmware versions.
OPEN_TIES_ON_ODD = {"silver_incremental_load", "silver_hourly_catchup", "firmware_health_trend"}


@pytest.mark.parametrize("scale", SCALES)
def test_network_percentiles_within_rank_bound(spark, scale):
    tables = data_dir(scale)
    con = duck_with_silver(tables)
    values = con.sql(
        "SELECT tenant_id, event_date, "
        "coalesce(list(throughput_mbps_down ORDER BY throughput_mbps_down) FILTER (WHERE throughput_mbps_down IS NOT NULL), []) AS v, "
        "coalesce(list(signal_strength_dbm ORDER BY signal_strength_dbm) FILTER (WHERE signal_strength_dbm IS NOT NULL), []) AS s "
        "FROM silver GROUP BY ALL"
    ).df()
    got = {(r["tenant_id"], r["event_date"]): r for r in gold.network_performance_daily(spark, tables).collect()}

    def check(sorted_vals, p, value, key=None):
        vals = [x for x in sorted_vals if x is not None and not (isinstance(x, float) and np.isnan(x))]
        n = len(vals)
        if n == 0:
            assert value is None
            return
        exact_rank = max(1, int(np.ceil(p * n)))
        ranks = [i + 1 for i, x in enumerate(vals) if x == value]
        assert ranks, (key, value, p)
        assert min(abs(r - exact_rank) for r in ranks) <= max(1, n / 10_000), (key, value, p, n, exact_rank, ranks)

    for rec in values.itertuples(index=False):
        row = got[(rec.tenant_id, rec.event_date)]
        for p, col in [(0.5, "throughput_down_p50_mbps"), (0.95, "throughput_down_p95_mbps"), (0.99, "throughput_down_p99_mbps")]:
            check(list(rec.v), p, row[col], (rec.tenant_id, rec.event_date))
        check(list(rec.s), 0.05, row["signal_dbm_p05"], (rec.tenant_id, rec.event_date))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_lag_distribution(spark, scale):
    tables = data_dir(scale)
    con = duck_with_silver(tables)
    lags = con.sql(
        "SELECT tenant_id, list(lag ORDER BY lag) AS v, avg(lag) AS mean, max(lag) AS mx FROM ("
        " SELECT tenant_id, (floor(epoch(_ingest_timestamp)) - floor(epoch(event_timestamp)))::BIGINT AS lag"
        " FROM telemetry_events WHERE _ingest_timestamp >= TIMESTAMPTZ '2026-03-31 00:00:00+00'"
        " AND event_timestamp IS NOT NULL) GROUP BY tenant_id"
    ).df()
    got = {r["tenant_id"]: r for r in reports.ingest_lag_distribution(spark, tables).collect()}
    assert len(got) == len(lags)
    for rec in lags.itertuples(index=False):
        row = got[rec.tenant_id]
        vals = list(rec.v)
        assert abs(row["avg_lag_sec"] - rec.mean) <= 1e-9 * max(1.0, abs(rec.mean))
        assert row["max_lag_sec"] == rec.mx
        n = len(vals)
        for p, col in [(0.5, "p50_lag_sec"), (0.95, "p95_lag_sec"), (0.99, "p99_lag_sec")]:
            exact = max(1, int(np.ceil(p * n)))
            ranks = [i + 1 for i, x in enumerate(vals) if x == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, n / 10_000)
