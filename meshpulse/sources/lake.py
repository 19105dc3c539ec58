"""Partitioned Parquet tables of the lake.

Plain Parquet has no transaction log, so every mutation is a DataFrame
computation followed by a partition write:

* ``append`` adds files to the partitions of the new rows;
* ``replace_partitions`` rewrites exactly the partitions that have new rows
  (dynamic partition overwrite) and empties the partitions of a declared scope
  that are left without rows;
* ``replace_table`` rewrites the whole table.

A job that rewrites a table it also reads first cuts the lineage with
``DataFrame.checkpoint`` in the shared checkpoint folder, so the rewrite never
reads files it is replacing. A multi-partition write is committed by Spark's
job commit; make each step replayable and run one writer per table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Concurrent jobs used to empty partitions left without rows.
EMPTYING_THREADS = 8

# Rows per output file; at the widths of these tables about 128 MB of Parquet.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """True when the table folder exists (local paths or any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


# Spark puts rows with an empty-string partition value into the folder of NULL.
# Partition columns whose delivered values may be empty (tenant ids as sent)
# are therefore stored with an escape in front of '' and of values that start
# with it, and restored on reading.
MAY_BE_EMPTY = ("tenant_id",)
ESCAPE = "~"


def stored_values(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` with its partition values as the table's folders name them."""
    for c in set(partition_cols).intersection(MAY_BE_EMPTY):
        value = F.col(c)
        escaped = (value == "") | value.startswith(ESCAPE)
        df = df.withColumn(c, F.when(escaped, F.concat(F.lit(ESCAPE), value)).otherwise(value))
    return df


def delivered_values(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Undo ``stored_values``. The expression uses the column alone, so filters on it still prune folders."""
    for c in set(partition_cols).intersection(MAY_BE_EMPTY):
        df = df.withColumn(c, F.when(F.col(c).startswith(ESCAPE), F.expr(f"substring({c}, 2)")).otherwise(F.col(c)))
    return df


def read(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]) -> DataFrame:
    """Read a lake table with its declared schema, column order and partition value types."""
    return delivered_values(spark.read.schema(schema).parquet(path), partition_cols).select(*schema.names)


def data_files(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]) -> DataFrame:
    """One row per data file that holds rows: partition values, ``file_path, size_bytes, modified_at, record_count``.

    File facts come with the scan of the partition columns alone, so no data column is read.
    """
    files = spark.read.schema(schema).parquet(path).select(
        *partition_cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return delivered_values(files, partition_cols).groupBy(*files.columns).agg(F.count(F.lit(1)).alias("record_count"))


def read_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]
) -> DataFrame:
    if exists(spark, path):
        return read(spark, path, schema, partition_cols)
    return spark.createDataFrame([], schema)


def gathered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` with the rows of one partition in the same few tasks, so that each partition gets few files.

    "rebalance" lets AQE split a hot partition into several tasks instead of one straggler.
    """
    return df.hint("rebalance", *partition_cols)


def _writer(df: DataFrame, partition_cols: list[str], cluster_by: list[str] | None = None, gather: bool = True):
    # Sorting within the task by the clustering columns puts rows of one
    # device next to each other, so Parquet row-group statistics skip well on
    # device filters.
    if partition_cols:
        df = stored_values(df, partition_cols)
        df = gathered(df, partition_cols) if gather else df
    if cluster_by:
        df = df.sortWithinPartitions(*partition_cols, *cluster_by)
    w = df.write.format("parquet")
    return w.partitionBy(*partition_cols) if partition_cols else w


def append(
    df: DataFrame, path: str, partition_cols: list[str], cluster_by: list[str] | None = None
) -> None:
    _writer(df, partition_cols, cluster_by).mode("append").save(path)


def replace_table(
    df: DataFrame, path: str, partition_cols: list[str], cluster_by: list[str] | None = None
) -> None:
    _writer(df, partition_cols, cluster_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).save(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    scope: DataFrame | None = None,
    cluster_by: list[str] | None = None,
    gather: bool = True,
) -> None:
    """Rewrite the partitions that have rows in ``df``; empty the rest of ``scope``.

    ``scope`` holds the partition values (the ``partition_cols``) the caller
    is replacing. Partitions in it with no new rows are overwritten with an
    empty file set, so their old rows disappear. The list of emptied
    partitions is partition metadata, small by construction. Without ``gather``
    each task writes the rows it has: for rows read from the table, which lie
    together already.
    """
    spark = df.sparkSession
    _writer(df, partition_cols, cluster_by, gather).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    if scope is None:
        return
    emptied = _folder_values(scope, partition_cols).join(_folder_values(df, partition_cols), partition_cols, "left_anti")
    empty = spark.createDataFrame([], df.drop(*partition_cols).schema)

    def clear(row) -> None:
        leaf = "/".join(f"{c}={partition_path_value(row[c])}" for c in partition_cols)
        folder = f"{path.rstrip('/')}/{leaf}"
        if exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)

    # Each emptied folder is one small, independent overwrite job.
    with ThreadPoolExecutor(max_workers=EMPTYING_THREADS) as pool:
        list(pool.map(clear, emptied.toLocalIterator()))


def replace_where(new_rows: DataFrame, path: str, partition_cols: list[str], condition: str) -> None:
    """Replace the stored rows that meet ``condition`` by ``new_rows``; all others stay as they are.

    ``condition`` is SQL over the table's columns; NULL counts as not met. A new
    row that does not meet it raises ``ValueError`` before anything is written.
    Only partitions with rows that go or come are rewritten.
    """
    met = F.coalesce(F.expr(condition), F.lit(False))
    new_rows = new_rows.checkpoint()
    if not new_rows.filter(~met).isEmpty():
        raise ValueError(f"new rows do not all meet the condition: {condition}")
    stored = read(new_rows.sparkSession, path, new_rows.schema, partition_cols)
    scope = stored.filter(met).select(*partition_cols).unionByName(new_rows.select(*partition_cols)).distinct().checkpoint()
    kept = in_partitions(stored, scope, partition_cols).filter(~met)
    replace_partitions(kept.unionByName(new_rows).checkpoint(), path, partition_cols, scope)


def in_partitions(rows: DataFrame, partitions: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``rows`` of the listed ``partitions``; a NULL partition value matches NULL."""
    listed = partitions.select(*[F.col(c).alias(f"_{c}") for c in partition_cols])
    return rows.join(listed, [rows[c].eqNullSafe(listed[f"_{c}"]) for c in partition_cols], "left_semi")


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _folder_values(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Distinct partition values of ``df`` as folder names, NULL by its default name."""
    stored = stored_values(df.select(*partition_cols), partition_cols)
    return stored.select(*[F.coalesce(F.col(c).cast("string"), F.lit(DEFAULT_PARTITION)).alias(c) for c in partition_cols]).distinct()


# Characters Spark escapes (as %XX) in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_path_value(value: str) -> str:
    """The directory name Spark gives a partition value."""
    out = []
    for ch in value:
        if ch in _ESCAPED or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that needs an OS path."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)
