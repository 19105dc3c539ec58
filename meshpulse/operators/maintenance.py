"""Table maintenance: file-size reports, compaction planning, retention and erasure filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshpulse.functions.quality import as_timestamp, ts_lit

TARGET_FILE_BYTES = 128 * 1024 * 1024
GIB = 1024 ** 3


def partition_of(path_col: str = "file_path") -> Column:
    """The ``name=value`` directories of a file path, '' when there are none."""
    directory = F.regexp_replace(F.col(path_col), r"/[^/]*$", "")
    return F.regexp_extract(directory, r"(?:^|/)([^/=]+=[^/]*(?:/[^/]*)*)$", 1)


def compaction_candidates(listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Table partitions with two or more files below the target size."""
    small = F.col("size_bytes") < target_bytes
    out = listing.groupBy("table_name", partition_of().alias("partition")).agg(
        F.count_if(small).alias("small_files"),
        F.sum(F.when(small, F.col("size_bytes")).otherwise(F.lit(0))).cast("bigint").alias("small_bytes"),
        F.count(F.lit(1)).alias("total_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )
    return out.filter(F.col("small_files") >= 2)


def table_file_report(listing: DataFrame, observed_at: dt.datetime | str) -> DataFrame:
    """Per table: files, bytes, gibibytes (3 places) and last modification."""
    out = listing.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    return out.select(
        "table_name", "num_files", "size_bytes", "last_modified",
        ts_lit(observed_at).alias("observed_at"),
        F.round(F.col("size_bytes").cast("double") / GIB, 3).alias("size_gb"),
    )


def retention_cutoff(as_of: dt.datetime | str, days: int) -> str:
    """First ``yyyy-MM-dd`` date kept: as_of's UTC date minus ``days``."""
    return (as_timestamp(as_of).date() - dt.timedelta(days=days)).isoformat()


def retained(df: DataFrame, date_col: Column, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Rows whose partition date is on or after the retention cutoff; NULL dates are kept."""
    return df.filter(date_col.isNull() | (date_col >= retention_cutoff(as_of, days)))


def expired(df: DataFrame, date_col: Column, as_of: dt.datetime | str, days: int) -> DataFrame:
    return df.filter(date_col < retention_cutoff(as_of, days))


def without_tenant(df: DataFrame, tenant_id: str) -> DataFrame:
    """Every row whose tenant_id is not exactly ``tenant_id`` (NULL and variants kept)."""
    return df.filter(~F.col("tenant_id").eqNullSafe(F.lit(tenant_id)))
