"""Maintenance jobs on the lake's partitioned Parquet tables.

Compaction and clustering rewrite each partition in one dynamic-partition
overwrite from a staged copy, so no partition is added or lost and each is
replaced as a whole at commit. Retention and erasure empty whole partitions
where the table is partitioned by the date or tenant they act on, and rewrite
the table otherwise.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse import session
from meshpulse.operators import maintenance
from meshpulse.operators.clustering import with_curve_position
from meshpulse.plans.gold import ALL_GOLD, BATCH_GOLD, run_time, silver_from_bronze
from meshpulse.plans.settings import AS_OF, TARGET_FILE_BYTES
from meshpulse.schemas import BRONZE_COLUMNS, BRONZE_PARTITIONS, BRONZE_SCHEMA, QUARANTINE_PARTITIONS, SILVER_PARTITIONS
from meshpulse.sources import lake
from meshpulse.sources.tables import read_bronze, read_table

#: Helper column while a table is clustered.
CURVE = "_curve_position"
FILE_SCHEMA = (
    "table_name string, partition_date string, tenant_id string, file_path string, size_bytes long, "
    "modified_at timestamp, record_count long"
)


def _table_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact(spark: SparkSession, path: str, partition_cols: list[str], schema, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite a partitioned table into files near ``target_bytes``, partition by partition.

    Rows are gathered per partition with a rebalance whose advisory size is
    the target, so adaptive execution cuts a large partition into
    target-sized tasks and merges small ones; each task writes one file per
    partition value.
    """
    staged = lake.read(spark, path, schema, partition_cols).checkpoint()
    conf = spark.conf
    old = conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    try:
        lake.replace_partitions(staged, path, partition_cols)
    finally:
        if old is None:
            conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        else:
            conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)


def cluster(
    spark: SparkSession,
    path: str,
    partition_cols: list[str],
    cluster_by: list[str],
    schema,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite a table so rows close in every column of ``cluster_by`` share files within each partition.

    Rows follow a Z-order curve through the clustering columns. Each file holds
    one stretch of it, so Parquet min/max statistics skip files for a filter on
    any of the columns, not just the first. Partition columns lead the range
    key, so ranges mix partitions at their edges only.
    """
    staged = lake.read(spark, path, schema, partition_cols).checkpoint()
    n = max(1, math.ceil(_table_bytes(spark, path) / target_bytes))
    placed = with_curve_position(lake.stored_values(staged, partition_cols), partition_cols, cluster_by, CURVE)
    order = [*partition_cols, CURVE, *cluster_by]
    ordered = placed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop(CURVE)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(path)


def compaction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions with two or more files under 128 MB, from a storage listing."""
    return maintenance.compaction_candidates(read_table(spark, tables_dir, "file_listing"))


def table_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table file count and size, appended to a size history; returns this observation."""
    session.prepare(spark)
    return record_sizes(read_table(spark, tables_dir, "file_listing"), size_history_path(spark))


def size_history_path(spark: SparkSession) -> str:
    """Where every run on this cluster appends its table sizes."""
    return f"{session.shared_root(spark)}/meshpulse/table_maintenance_metrics"


def record_sizes(listing: DataFrame, history_path: str) -> DataFrame:
    """Append each table's totals in a file ``listing`` to the size history; returns them."""
    report = maintenance.table_file_report(listing, AS_OF).checkpoint()
    lake.append(report, history_path, [])
    return report


def stored_files(spark: SparkSession, tables: dict[str, tuple]) -> DataFrame:
    """Data files of the lake tables ``name: (path, schema, partition columns)``, date column first.

    Returns ``table_name, partition_date, tenant_id, file_path, size_bytes,
    modified_at, record_count``. A missing table is logged and left out.
    """
    listing = spark.createDataFrame([], FILE_SCHEMA)
    for name, (path, schema, partition_cols) in tables.items():
        if not lake.exists(spark, path):
            logging.getLogger(__name__).warning("table %s does not exist at %s", name, path)
            continue
        files = lake.data_files(spark, path, schema, partition_cols)
        listing = listing.unionByName(
            files.withColumnRenamed(partition_cols[0], "partition_date").withColumn("table_name", F.lit(name))
        )
    return listing


def stored_table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze, silver and two gold tables, then list rows, files and bytes per partition."""
    root = session.work_dir(spark, "lake")
    run_ts = run_time()
    silver = silver_from_bronze(spark, tables_dir, AS_OF, run_ts).checkpoint()
    contents = {
        "bronze.raw_telemetry": (read_bronze(spark, tables_dir), BRONZE_PARTITIONS),
        "silver.device_events": (silver, SILVER_PARTITIONS),
        "gold.device_health_daily": (BATCH_GOLD["device_health_daily"][0](silver, run_ts), SILVER_PARTITIONS),
        "gold.tenant_sla_hourly": (BATCH_GOLD["tenant_sla_hourly"][0](silver, run_ts), SILVER_PARTITIONS),
    }
    tables = {}
    for name, (rows, partition_cols) in contents.items():
        path = f"{root}/{name.replace('.', '/')}"
        lake.replace_table(rows, path, partition_cols)
        tables[name] = (path, rows.schema, partition_cols)
    files = stored_files(spark, tables).checkpoint()
    record_sizes(files, size_history_path(spark))
    return files.groupBy("table_name", "partition_date", "tenant_id").agg(
        F.sum("record_count").alias("record_count"),
        F.count(F.lit(1)).alias("num_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def _write_bronze_small_files(spark: SparkSession, tables_dir: str, files_per_partition: int = 4) -> tuple[str, object]:
    """The bronze table written as many small files per partition, as hourly appends leave it."""
    session.prepare(spark)
    path = f"{session.work_dir(spark, 'bronze')}/bronze"
    bronze = read_bronze(spark, tables_dir)
    for i in range(files_per_partition):
        part = bronze.filter(F.pmod(F.xxhash64(*BRONZE_COLUMNS), F.lit(files_per_partition)) == i)
        lake.append(part, path, BRONZE_PARTITIONS)
    return path, bronze.schema


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a bronze table written in small appends; returns its rows read back."""
    path, schema = _write_bronze_small_files(spark, tables_dir)
    compact(spark, path, BRONZE_PARTITIONS, schema)
    return lake.read(spark, path, schema, BRONZE_PARTITIONS).select(*BRONZE_COLUMNS)


def cluster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver and daily health, cluster both within partitions; returns silver read back."""
    root = session.work_dir(spark, "lake")
    run_ts = run_time()
    silver = silver_from_bronze(spark, tables_dir, AS_OF, run_ts).checkpoint()
    silver_path = f"{root}/silver/device_events"
    lake.replace_table(silver, silver_path, SILVER_PARTITIONS)
    cluster(spark, silver_path, SILVER_PARTITIONS, ["device_id", "event_timestamp"], silver.schema)
    health = BATCH_GOLD["device_health_daily"][0](silver, run_ts)
    health_path = f"{root}/gold/device_health_daily"
    lake.replace_table(health, health_path, SILVER_PARTITIONS)
    cluster(spark, health_path, SILVER_PARTITIONS, ["device_id"], health.schema)
    return lake.read(spark, silver_path, silver.schema, SILVER_PARTITIONS)


def purge_expired(
    spark: SparkSession,
    path: str,
    schema,
    date_col: str,
    partition_cols: list[str],
    days: int,
    as_of=AS_OF,
    date_expr=None,
) -> None:
    """Expire rows of a table whose date is older than ``days``.

    Where ``date_col`` is a partition column, whole expired partitions are
    emptied and nothing else is rewritten; otherwise the table is rewritten
    without the expired rows. ``date_expr`` gives the ``yyyy-MM-dd`` date when
    it is not a column (e.g. the date of a timestamp).
    """
    table = lake.read(spark, path, schema, partition_cols)
    if date_col in partition_cols and date_expr is None:
        scope = maintenance.expired(table.select(*partition_cols).distinct(), F.col(date_col), as_of, days)
        lake.replace_partitions(table.limit(0), path, partition_cols, scope.checkpoint())
    else:
        when = date_expr if date_expr is not None else F.col(date_col)
        kept = maintenance.retained(table, when, as_of, days).checkpoint()
        lake.replace_table(kept, path, partition_cols)


# Retention period the registered retention job applies to bronze.
BRONZE_CHECK_DAYS = 14


def retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expire bronze partitions older than 14 days; returns the rows kept."""
    path, schema = _write_bronze_small_files(spark, tables_dir, files_per_partition=1)
    purge_expired(spark, path, schema, "_ingest_date", BRONZE_PARTITIONS, BRONZE_CHECK_DAYS)
    return lake.read(spark, path, schema, BRONZE_PARTITIONS).select(*BRONZE_COLUMNS)


def erase_tenant(spark: SparkSession, path: str, schema, tenant_id: str, partition_cols: list[str]) -> None:
    """Remove every row of one tenant; only its partitions are rewritten when partitioned by tenant."""
    table = lake.read(spark, path, schema, partition_cols)
    if "tenant_id" in partition_cols:
        scope = table.select(*partition_cols).distinct().filter(F.col("tenant_id") == tenant_id)
        lake.replace_partitions(table.limit(0), path, partition_cols, scope.checkpoint())
    else:
        kept = maintenance.without_tenant(table, tenant_id).checkpoint()
        lake.replace_table(kept, path, partition_cols)


ERASED_TENANT = "tenant_c"


def tenant_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase one tenant from a bronze table; returns the remaining rows."""
    path, schema = _write_bronze_small_files(spark, tables_dir, files_per_partition=1)
    erase_tenant(spark, path, schema, ERASED_TENANT, BRONZE_PARTITIONS)
    return lake.read(spark, path, schema, BRONZE_PARTITIONS).select(*BRONZE_COLUMNS)



def gold_schema(spark: SparkSession, name: str):
    """Schema of a gold table, as its builder produces it."""
    from meshpulse.plans.silver import silver_schema

    builder = ALL_GOLD[name][0]
    return builder(spark.createDataFrame([], silver_schema(spark))).schema


def purge_lake(
    spark: SparkSession,
    root: str,
    bronze_path: str | None = None,
    days: dict[str, int] | None = None,
    as_of=AS_OF,
) -> None:
    """Apply each layer's retention: bronze by ingest date, quarantine by quarantine date,
    silver and gold by event date (partition-level where the table is partitioned by it)."""
    from meshpulse.plans.settings import RETENTION_DAYS
    from meshpulse.plans.silver import LakePaths, quarantine_schema, silver_schema

    days = {**RETENTION_DAYS, **(days or {})}
    paths = LakePaths(root)
    if bronze_path and lake.exists(spark, bronze_path):
        purge_expired(spark, bronze_path, BRONZE_SCHEMA, "_ingest_date", BRONZE_PARTITIONS, days["bronze"], as_of)
    if lake.exists(spark, paths.quarantine):
        purge_expired(spark, paths.quarantine, quarantine_schema(), "_quarantined_at", QUARANTINE_PARTITIONS, days["quarantine"], as_of,
                      date_expr=F.date_format(F.col("_quarantined_at"), "yyyy-MM-dd"))
    if lake.exists(spark, paths.silver):
        purge_expired(spark, paths.silver, silver_schema(spark), "event_date", SILVER_PARTITIONS, days["silver"], as_of)
    for name in ALL_GOLD:
        gold_path = f"{paths.gold}/{name}"
        if lake.exists(spark, gold_path):
            purge_expired(spark, gold_path, gold_schema(spark, name), "event_date", SILVER_PARTITIONS, days["gold"], as_of)


def erase_tenant_everywhere(
    spark: SparkSession, root: str, tenant_id: str, bronze_path: str | None = None, dim_path: str | None = None
) -> None:
    """Erase one tenant from bronze, quarantine, silver, the dimension and every gold table."""
    from meshpulse.plans.silver import LakePaths, quarantine_schema, silver_schema
    from meshpulse.schemas import DIM_PARTITIONS, DIM_SCHEMA

    paths = LakePaths(root)
    tables = [
        (bronze_path, BRONZE_SCHEMA, BRONZE_PARTITIONS),
        (paths.quarantine, quarantine_schema(), QUARANTINE_PARTITIONS),
        (paths.silver, silver_schema(spark), SILVER_PARTITIONS),
        (dim_path, DIM_SCHEMA, DIM_PARTITIONS),
    ] + [(f"{paths.gold}/{name}", gold_schema(spark, name), SILVER_PARTITIONS) for name in ALL_GOLD]
    for path, schema, parts in tables:
        if path and lake.exists(spark, path):
            erase_tenant(spark, path, schema, tenant_id, parts)
