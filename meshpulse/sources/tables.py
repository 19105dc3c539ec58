"""Input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshpulse.schemas import BRONZE_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze telemetry table, columns in bronze order."""
    return read_table(spark, tables_dir, "telemetry_events").select(*BRONZE_COLUMNS)
