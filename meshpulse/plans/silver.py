"""Silver jobs: incremental load from bronze, hourly catch-up, backfill, late-batch upserts.

The lake layout under one root folder::

    <root>/silver/device_events          partitioned by event_date, tenant_id
    <root>/silver/quarantine_device_events  partitioned by ingest date
    <root>/_run_log                       append-only batch records
    <root>/_cursors                       ingest-time cursor per completed load, and how far gold follows silver
    <root>/_touched                       silver partitions that each upsert rewrites
    <root>/_streams                       checkpoints of the streamed layers
    <root>/bronze/raw_telemetry           partitioned by ingest date, tenant_id
    <root>/gold/<table>                   partitioned by event_date, tenant_id
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshpulse import session
from meshpulse.functions.quality import QualityRule, as_timestamp, default_rules, failed_rules, passes_blocking, ts_lit, with_signal_range
from meshpulse.operators import monitoring, quality, upsert
from meshpulse.operators.silver import enrich_to_silver, latest_delivery, latest_delivery_of_stored
from meshpulse.plans.gold import BATCH_GOLD, refresh_gold_tables, run_time
from meshpulse.plans.settings import AS_OF, FAIL_ON_CRITICAL, LATE_BATCH_CUTOFF
from meshpulse.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    GOLD_PARTITIONS,
    QUARANTINE_COLUMNS,
    QUARANTINE_PARTITIONS,
    SILVER_COLUMNS,
    SILVER_PARTITIONS,
)
from meshpulse.sources import lake, runlog
from meshpulse.sources.tables import read_bronze

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("cursor_ts", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


# Ingest hours that a catch-up takes in one load.
CATCH_UP_HOURS = 24 * 7


class LakePaths:
    """Table locations under one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.silver = f"{self.root}/silver/device_events"
        self.quarantine = f"{self.root}/silver/quarantine_device_events"
        self.run_log = f"{self.root}/_run_log"
        self.cursors = f"{self.root}/_cursors"
        self.gold = f"{self.root}/gold"
        self.bronze = f"{self.root}/bronze/raw_telemetry"
        self.touched = f"{self.root}/_touched"
        self.streams = f"{self.root}/_streams"


def silver_schema(spark: SparkSession) -> T.StructType:
    """Schema of the silver table, as the enrichment produces it."""
    return enrich_to_silver(spark.createDataFrame([], BRONZE_SCHEMA)).schema


def quarantine_schema() -> T.StructType:
    return T.StructType(
        BRONZE_SCHEMA.fields
        + [
            T.StructField("_dq_failed_rules", T.ArrayType(T.StringType())),
            T.StructField("_quarantined_at", T.TimestampType()),
        ]
    )


def read_silver(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return lake.read_or_empty(spark, paths.silver, silver_schema(spark), SILVER_PARTITIONS)


def read_quarantine(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return lake.read_or_empty(spark, paths.quarantine, quarantine_schema(), QUARANTINE_PARTITIONS)


TOUCHED_SCHEMA = "event_date string, tenant_id string, logged_at timestamp"


def current_cursor(spark: SparkSession, paths: LakePaths, layer: str = "silver") -> dt.datetime | None:
    """Greatest recorded cursor of a layer (ingest time for silver loads); None before the first load."""
    if not lake.exists(spark, paths.cursors):
        return None
    row = lake.read(spark, paths.cursors, CURSOR_SCHEMA, []).filter(F.col("layer") == layer).agg(
        F.max("cursor_ts").alias("c")
    ).first()
    return row["c"] if row else None


def record_cursors(spark: SparkSession, paths: LakePaths, cursors: DataFrame, run_id: str, layer: str = "silver") -> None:
    """Append cursor records (column ``cursor_ts``) after a load's writes succeeded."""
    recs = cursors.select(
        F.lit(layer).alias("layer"),
        F.col("cursor_ts"),
        F.lit(run_id).alias("run_id"),
        ts_lit(runlog.now()).alias("recorded_at"),
    )
    lake.append(recs, paths.cursors, [])


def new_bronze_rows(bronze: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Bronze rows ingested after the cursor; the date bound prunes ingest partitions."""
    if cursor is None:
        return bronze
    c = as_timestamp(cursor)
    return bronze.filter(
        (F.col("_ingest_date") >= c.strftime("%Y-%m-%d")) & (F.col("_ingest_timestamp") > ts_lit(c))
    )


def append_quarantine(rejects: DataFrame, paths: LakePaths, low: dt.datetime | None, high) -> None:
    """Append rejected rows, skipping rows already quarantined by an earlier try of the batch."""
    spark = rejects.sparkSession
    existing = read_quarantine(spark, paths)
    window = (F.col("_ingest_date") <= f"{as_timestamp(high):%Y-%m-%d}") & (F.col("_ingest_timestamp") <= ts_lit(high))
    if low is not None:
        window = window & (F.col("_ingest_date") >= f"{as_timestamp(low):%Y-%m-%d}") & (F.col("_ingest_timestamp") > ts_lit(low))
    prior = existing.filter(window).select(*BRONZE_COLUMNS)
    same = None
    for c in BRONZE_COLUMNS:
        eq = rejects[c].eqNullSafe(prior[c])
        same = eq if same is None else same & eq
    fresh = rejects.join(prior, same, "left_anti")
    lake.append(fresh.select(*QUARANTINE_COLUMNS), paths.quarantine, QUARANTINE_PARTITIONS)


def upsert_silver(batch: DataFrame, paths: LakePaths) -> None:
    """Upsert ``batch``, which holds one row per event, into the silver table.

    Partitions that lose a stored row are rewritten, the others gain files. Rows
    that stay are not shuffled for it unless very many are replaced. The
    touched partitions are logged first, so that gold follows even if a write
    stops midway. Rows are taken out before the rest is added, so the same batch
    can be upserted again after a stop.
    """
    spark, clusters = batch.sparkSession, ["device_id", "event_timestamp"]
    if not lake.exists(spark, paths.silver):
        log_touched(batch.select(*SILVER_PARTITIONS).distinct(), paths)
        lake.append(batch, paths.silver, SILVER_PARTITIONS, clusters)
        return
    target = read_silver(spark, paths)
    incoming = upsert.incoming_rows(target, batch).checkpoint()
    log_touched(upsert.touched_partitions(incoming), paths)
    losing = upsert.losing_partitions(incoming).checkpoint()
    if not losing.isEmpty():
        received = incoming.join(F.broadcast(losing), SILVER_PARTITIONS, "left_semi")
        replaced = upsert.replaced_keys(incoming)
        if in_place := upsert.are_few(replaced):
            replaced, received = F.broadcast(replaced), lake.gathered(received, SILVER_PARTITIONS)
        rows = upsert.rewritten_rows(target, received, replaced, losing).checkpoint()
        lake.replace_partitions(rows, paths.silver, SILVER_PARTITIONS, losing, clusters, gather=not in_place)
    added = incoming.join(F.broadcast(losing), SILVER_PARTITIONS, "left_anti")
    lake.append(added.select(*SILVER_COLUMNS), paths.silver, SILVER_PARTITIONS, clusters)


def log_touched(touched: DataFrame, paths: LakePaths) -> None:
    lake.append(touched.withColumn("logged_at", ts_lit(runlog.now())), paths.touched, [])


def load_silver(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LakePaths,
    as_of: dt.datetime = AS_OF,
    fail_on_critical: bool = FAIL_ON_CRITICAL,
    run_ts: dt.datetime | None = None,
    quarantine_stamp: str | None = None,
) -> int:
    """One incremental silver load. Returns the number of rows upserted.

    Takes bronze rows after the recorded cursor, validates them (one pass,
    before any write), aborts when the CRITICAL gate is on and fired, appends
    rejects to quarantine, upserts the enriched survivors, and records the
    batch's greatest ingest time as the new cursor only after both writes.
    ``quarantine_stamp`` names a bronze column to use as the quarantine time
    instead of the run time.
    """
    session.prepare(spark)
    session.shared_root(spark)
    run_ts = run_ts or run_time()
    run_id = f"silver-{run_ts:%Y-%m-%dT%H%M%S}"
    rules = default_rules(as_of)
    cursor = current_cursor(spark, paths)
    batch = new_bronze_rows(bronze, cursor).select(*BRONZE_COLUMNS).checkpoint()
    summary = quality.quality_summary(batch, rules).crossJoin(
        batch.agg(F.max("_ingest_timestamp").alias("high"))
    ).first().asDict()
    if not summary["total"]:
        return 0
    quality.critical_gate(summary, fail_on_critical)
    runlog.log_single(spark, paths.run_log, run_id, "silver", "STARTED", run_ts)
    try:
        if summary["quarantined"]:
            rejects = quality.quarantine_rows(batch, rules, run_ts)
            if quarantine_stamp:
                rejects = rejects.withColumn("_quarantined_at", F.col(quarantine_stamp))
            append_quarantine(rejects, paths, cursor, summary["high"])
        clean = latest_delivery_of_stored(enrich_to_silver(quality.clean_rows(batch, rules), run_ts))
        clean = clean.checkpoint()
        upsert_silver(clean, paths)
        upserted = clean.count()
    except Exception as exc:
        runlog.log_single(spark, paths.run_log, run_id, "silver", "FAILED", run_ts, error=str(exc)[:4000])
        raise
    record_cursors(
        spark, paths, spark.createDataFrame([(summary["high"],)], "cursor_ts timestamp"), run_id
    )
    runlog.log_single(spark, paths.run_log, run_id, "silver", "SUCCESS", run_ts, row_count=upserted)
    return upserted


def load_streamed_batch(batch: DataFrame, paths: LakePaths, as_of: dt.datetime = AS_OF, run_ts: dt.datetime | None = None) -> None:
    """Load one micro-batch of bronze rows into silver and quarantine, in whatever order batches arrive.

    The stream's checkpoint takes the place of the cursor. A repeated batch changes nothing.
    """
    rules, run_ts = default_rules(as_of), run_ts or run_time()
    batch = batch.select(*BRONZE_COLUMNS).checkpoint()
    rejects = quality.quarantine_rows(batch, rules, run_ts)
    low, high = rejects.agg(F.min("_ingest_timestamp"), F.max("_ingest_timestamp")).first()
    if high is not None:
        append_quarantine(rejects, paths, low - dt.timedelta(microseconds=1), high)
    upsert_silver(latest_delivery_of_stored(enrich_to_silver(quality.clean_rows(batch, rules), run_ts)).checkpoint(), paths)


def catch_up_silver(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LakePaths,
    as_of: dt.datetime = AS_OF,
    run_ts: dt.datetime | None = None,
    hours_per_load: int = CATCH_UP_HOURS,
) -> int:
    """Load every pending ingest hour into silver, in ascending order; returns the rows upserted.

    ``hours_per_load`` hours go through one incremental load, which then leaves
    one cursor per hour. An upsert keeps the latest delivery per key whatever the
    batch boundaries, so the result does not depend on that number. After a stop
    the next run goes on from the last recorded cursor.
    """
    hours = new_bronze_rows(bronze, current_cursor(spark, paths)).groupBy(
        F.date_trunc("hour", "_ingest_timestamp").alias("hour")
    ).agg(F.max("_ingest_timestamp").alias("cursor_ts"))
    pending = [row["cursor_ts"] for row in hours.orderBy("hour").collect()]
    upserted = 0
    for first in range(0, len(pending), hours_per_load):
        cursors = pending[first : first + hours_per_load]
        arrived = (F.col("_ingest_date") <= f"{as_timestamp(cursors[-1]):%Y-%m-%d}") & (F.col("_ingest_timestamp") <= ts_lit(cursors[-1]))
        upserted += load_silver(spark, bronze.filter(arrived), paths, as_of, run_ts=run_ts)
        if cursors[:-1]:
            earlier = spark.createDataFrame([(c,) for c in cursors[:-1]], "cursor_ts timestamp")
            record_cursors(spark, paths, earlier, f"silver-catchup-{cursors[-1]:%Y%m%dT%H%M%S}")
    return upserted


def reprocess_quarantine(
    spark: SparkSession, paths: LakePaths, rules: list[QualityRule], run_ts: dt.datetime | None = None
) -> int:
    """Release quarantined rows that pass ``rules`` into silver; returns how many.

    The others stay, with the rules they fail now. Silver is written first: after
    a stop in between, the next run releases the same rows again, and the upsert
    of rows already there changes nothing.
    """
    session.prepare(spark)
    held = read_quarantine(spark, paths).checkpoint()
    released = quality.clean_rows(held, rules).checkpoint()
    count = released.count()
    if count:
        upsert_silver(latest_delivery(enrich_to_silver(released, run_ts or run_time())).checkpoint(), paths)
    kept = held.filter(~passes_blocking(rules)).withColumn("_dq_failed_rules", failed_rules(rules))
    lake.replace_partitions(kept.select(*QUARANTINE_COLUMNS), paths.quarantine, QUARANTINE_PARTITIONS, held)
    return count


def _paths(spark: SparkSession, label: str) -> LakePaths:
    session.shared_root(spark)
    return LakePaths(session.work_dir(spark, label))


def silver_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all of bronze into a new silver table and return it."""
    paths = _paths(spark, "silver")
    load_silver(spark, read_bronze(spark, tables_dir), paths)
    return read_silver(spark, paths)


def silver_hourly_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch a new silver table up over every ingest hour of bronze and return it."""
    paths = _paths(spark, "silver")
    catch_up_silver(spark, read_bronze(spark, tables_dir), paths)
    return read_silver(spark, paths)


# Signal range of the corrected rule that quarantined rows are checked against again.
LOOSER_SIGNAL_RANGE = (-140, 20)


def quarantine_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver, then release quarantined rows under a wider signal range; returns silver."""
    paths = _paths(spark, "lake")
    load_silver(spark, read_bronze(spark, tables_dir), paths)
    reprocess_quarantine(spark, paths, with_signal_range(default_rules(AS_OF), *LOOSER_SIGNAL_RANGE))
    return read_silver(spark, paths)


# Ingest date whose load is skipped in the gap report's stored silver table.
SKIPPED_INGEST_DATE = "2026-03-18"


def silver_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver without one ingest day, as a skipped load leaves it, and find the hours to reload."""
    paths = _paths(spark, "silver")
    bronze = read_bronze(spark, tables_dir)
    load_silver(spark, bronze.filter(F.date_format("_ingest_timestamp", "yyyy-MM-dd") != SKIPPED_INGEST_DATE), paths)
    return monitoring.silver_gaps(_silver_of(bronze, run_time()), read_silver(spark, paths))


def _late_batch(spark: SparkSession, tables_dir: str, cutoff: dt.datetime):
    bronze = read_bronze(spark, tables_dir)
    early = bronze.filter(F.col("_ingest_timestamp") < ts_lit(cutoff))
    late = bronze.filter(~(F.col("_ingest_timestamp") < ts_lit(cutoff)))
    return early, late


def _silver_of(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    rules = default_rules(AS_OF)
    return latest_delivery(enrich_to_silver(quality.clean_rows(bronze, rules), run_ts))


def upsert_touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions a late batch's upsert must rewrite, with row movements per partition."""
    session.prepare(spark)
    run_ts = run_time()
    session.shared_root(spark)
    early, late = _late_batch(spark, tables_dir, LATE_BATCH_CUTOFF)
    target = _silver_of(early, run_ts).checkpoint()
    return upsert.touched_partition_report(target, _silver_of(late, run_ts).checkpoint())


def refresh_gold_partitions(
    spark: SparkSession, paths: LakePaths, touched: DataFrame, run_ts: dt.datetime | None = None,
    builders=BATCH_GOLD,
) -> DataFrame:
    """Recompute gold for the touched (event_date, tenant_id) partitions only.

    Silver rows of those partitions are selected by a semi join on the
    partition columns, so only their directories are read; partitions left
    without rows are emptied.
    """
    silver = read_silver(spark, paths).join(F.broadcast(touched), SILVER_PARTITIONS, "left_semi").checkpoint()
    return refresh_gold_tables(silver, paths.gold, builders, run_ts, scope=touched)


def follow_silver(spark: SparkSession, paths: LakePaths, run_ts: dt.datetime | None = None, builders=BATCH_GOLD) -> int:
    """Bring gold up to date with every upsert since the last call; returns the rows written.

    Only partitions that upserts touched are read and rebuilt. How far gold has
    come is recorded last, so a failed refresh is repeated by the next call.
    """
    logged = spark.read.schema(TOUCHED_SCHEMA).parquet(paths.touched) if lake.exists(spark, paths.touched) else spark.createDataFrame([], TOUCHED_SCHEMA)
    done = current_cursor(spark, paths, "gold")
    pending = (logged if done is None else logged.filter(F.col("logged_at") > ts_lit(done))).checkpoint()
    latest = pending.agg(F.max("logged_at")).first()[0]
    if latest is None:
        return 0
    run_ts = run_ts or run_time()
    written = refresh_gold_partitions(spark, paths, pending.select(*SILVER_PARTITIONS).distinct(), run_ts, builders)
    record_cursors(spark, paths, spark.createDataFrame([(latest,)], "cursor_ts timestamp"), f"gold-{run_ts:%Y-%m-%dT%H%M%S}", "gold")
    return int(written.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold from early silver, upsert a late batch, recompute only touched partitions.

    Returns the refreshed daily device health table.
    """
    session.prepare(spark)
    paths = _paths(spark, "lake")
    early, late = _late_batch(spark, tables_dir, LATE_BATCH_CUTOFF)
    first_ts = run_time()
    load_silver(spark, early, paths, run_ts=first_ts)
    refresh_gold_tables(read_silver(spark, paths).checkpoint(), paths.gold, BATCH_GOLD, first_ts)
    record_cursors(spark, paths, spark.createDataFrame([(runlog.now(),)], "cursor_ts timestamp"), f"gold-{first_ts:%Y-%m-%dT%H%M%S}", "gold")
    second_ts = run_time() + dt.timedelta(seconds=1)
    load_silver(spark, late, paths, run_ts=second_ts)
    follow_silver(spark, paths, second_ts)
    health = BATCH_GOLD["device_health_daily"][0]
    schema = health(read_silver(spark, paths).limit(0), second_ts).schema
    return lake.read(spark, f"{paths.gold}/device_health_daily", schema, GOLD_PARTITIONS)


# Backfill ---------------------------------------------------------------------

def backfill_scope(bronze: DataFrame, start: str, end: str, tenant_id: str | None = None) -> DataFrame:
    """Bronze rows whose UTC event date is in [start, end] (and of the tenant)."""
    d = F.date_format(F.col("event_timestamp"), "yyyy-MM-dd")
    rows = bronze.filter((d >= start) & (d <= end))
    if tenant_id is not None:
        rows = rows.filter(F.col("tenant_id") == tenant_id)
    return rows


def backfill_silver(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LakePaths,
    start: str,
    end: str,
    tenant_id: str | None = None,
    layers: tuple[str, ...] = ("silver", "gold"),
    dry_run: bool = False,
    as_of: dt.datetime = AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild silver (and gold) for an inclusive event-date range and optional tenant.

    Rejected rows are discarded (no quarantine, no gate); survivors are
    deduplicated and enriched as in the incremental load. Every silver
    partition of a range date that has bronze rows is replaced (only the
    tenant's when given); dates without bronze rows stay as they are. The
    cursor is never moved. A dry run returns the scope (event_date, tenant_id
    and row count) and writes nothing. Returns the replacement rows.
    """
    session.prepare(spark)
    run_ts = run_ts or run_time()
    scoped = backfill_scope(bronze, start, end, tenant_id)
    dates = scoped.select(F.date_format(F.col("event_timestamp"), "yyyy-MM-dd").alias("event_date")).distinct()
    replacement = _silver_of(scoped, run_ts)
    if dry_run:
        return replacement.groupBy(*SILVER_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    replacement = replacement.checkpoint()
    existing = read_silver(spark, paths)
    if tenant_id is not None:
        scope = dates.withColumn("tenant_id", F.lit(tenant_id)).checkpoint()
    else:
        scope = (
            existing.join(dates, "event_date", "left_semi").select(*SILVER_PARTITIONS)
            .unionByName(replacement.select(*SILVER_PARTITIONS)).distinct().checkpoint()
        )
    if "silver" in layers:
        lake.replace_partitions(replacement, paths.silver, SILVER_PARTITIONS, scope,
                                cluster_by=["device_id", "event_timestamp"])
    if "gold" in layers:
        refresh_gold_partitions(spark, paths, scope, run_ts)
    return replacement


# Date range rebuilt by the registered backfill job.
BACKFILL_START = "2026-03-10"
BACKFILL_END = "2026-03-12"


def backfill_silver_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver from all of bronze, then backfill 2026-03-10..12 for all tenants."""
    paths = _paths(spark, "lake")
    bronze = read_bronze(spark, tables_dir)
    load_silver(spark, bronze, paths)
    return backfill_silver(spark, bronze, paths, BACKFILL_START, BACKFILL_END)


__all__ = [
    "LakePaths", "load_silver", "catch_up_silver", "backfill_silver", "refresh_gold_partitions",
    "reprocess_quarantine", "quarantine_reprocess", "silver_gap_report", "silver_incremental_load", "silver_hourly_catchup", "upsert_touched_partitions",
    "gold_incremental_refresh", "backfill_silver_range",
]
