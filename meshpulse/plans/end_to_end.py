"""Landing to bronze to silver to gold, in order, stopping at the first failing layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse import session
from meshpulse.plans.bronze import ingest_landing_batch
from meshpulse.plans.gold import run_time
from meshpulse.plans.settings import AS_OF, FAIL_ON_CRITICAL
from meshpulse.plans.silver import LakePaths, follow_silver, load_silver, load_streamed_batch
from meshpulse.schemas import BRONZE_COLUMNS, BRONZE_PARTITIONS, BRONZE_SCHEMA
from meshpulse.sources import lake, landing, runlog
from meshpulse.sources.tables import read_table
from meshpulse.streaming import jobs

RESULT_SCHEMA = "layer string, status string, rows bigint, error string"


def run_in_order(spark: SparkSession, layers: dict[str, Callable[[], int]]) -> DataFrame:
    """Run the layers one after the other; returns one status row per layer.

    A failing layer is reported with its error and the later ones as SKIPPED.
    """
    results: list[tuple] = []
    for name, layer in layers.items():
        if results and results[-1][1] != "SUCCESS":
            results.append((name, "SKIPPED", None, None))
            continue
        try:
            results.append((name, "SUCCESS", int(layer()), None))
        except Exception as exc:
            results.append((name, "FAILED", None, str(exc)[:1000]))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def logged_layer(spark: SparkSession, paths: LakePaths, name: str, run_ts: dt.datetime, work: Callable[[], int]) -> Callable[[], int]:
    """``work`` with a run-log record of its start and one of its outcome."""

    def layer() -> int:
        started, run_id = runlog.now(), f"{name}-{run_ts:%Y-%m-%dT%H%M%S}"
        runlog.log_single(spark, paths.run_log, run_id, name, "STARTED", started)
        try:
            rows = work()
        except Exception as exc:
            runlog.log_single(spark, paths.run_log, run_id, name, "FAILED", started, error=str(exc)[:4000])
            raise
        runlog.log_single(spark, paths.run_log, run_id, name, "SUCCESS", started, row_count=rows)
        return rows

    return layer


def run_layers(
    spark: SparkSession,
    lines: DataFrame,
    paths: LakePaths,
    prior_log: DataFrame | None = None,
    fail_on_critical: bool = FAIL_ON_CRITICAL,
) -> DataFrame:
    """Run bronze, silver and gold in order over a batch of landing lines; returns one status row per layer.

    Each layer writes its own run-log records.
    """
    session.prepare(spark)
    run_ts = run_time()

    def silver_layer() -> int:
        bronze = lake.read_or_empty(spark, paths.bronze, BRONZE_SCHEMA, BRONZE_PARTITIONS).select(*BRONZE_COLUMNS)
        return load_silver(spark, bronze, paths, AS_OF, fail_on_critical, run_ts)

    return run_in_order(spark, {
        "bronze": lambda: ingest_landing_batch(lines, paths.bronze, paths.run_log, prior_log),
        "silver": silver_layer,
        "gold": logged_layer(spark, paths, "gold", run_ts, lambda: follow_silver(spark, paths, run_ts)),
    })


def run_streamed_layers(
    spark: SparkSession, landing_root: str, paths: LakePaths, logical_root: str | None = None, max_files: int = jobs.MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Take the new files of a landing folder through bronze, silver and gold, then stop; returns one status row per layer.

    Each layer remembers by itself how far it has come: two streams by their
    checkpoints, gold by its cursor in the log of touched partitions. So a run
    after a failed layer takes up what that layer has missed, and files may
    arrive in any order. Repeating a stopped step neither loses nor doubles rows.
    ``rows`` of silver counts the bronze rows that it took.
    """
    session.prepare(spark)
    session.shared_root(spark)
    run_ts = run_time()
    taken = {"bronze": 0, "silver": 0}

    def land(lines: DataFrame) -> None:
        lines = lines.withColumn("file_path", landing.known_as(F.col("file_path"), landing_root, logical_root))
        taken["bronze"] += ingest_landing_batch(lines, paths.bronze, paths.run_log)

    def load(batch: DataFrame) -> None:
        rows = lake.delivered_values(batch, BRONZE_PARTITIONS).checkpoint()
        load_streamed_batch(rows, paths, AS_OF, run_ts)
        taken["silver"] += rows.count()

    def bronze_layer() -> int:
        jobs.take_landing_files(spark, landing_root, f"{paths.streams}/bronze", land, max_files)
        return taken["bronze"]

    def silver_layer() -> int:
        if lake.exists(spark, paths.bronze):
            jobs.upsert_silver_from_stream(spark, paths.bronze, f"{paths.streams}/silver", load)
        return taken["silver"]

    layers = {"bronze": bronze_layer, "silver": silver_layer, "gold": lambda: follow_silver(spark, paths, run_ts)}
    return run_in_order(spark, {name: logged_layer(spark, paths, name, run_ts, work) for name, work in layers.items()})


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three layers over the landing lines, skipping files the run log marks done."""
    session.shared_root(spark)
    paths = LakePaths(session.work_dir(spark, "lake"))
    lines = read_table(spark, tables_dir, "landing_lines")
    prior = read_table(spark, tables_dir, "batch_log")
    return run_layers(spark, lines, paths, prior)
