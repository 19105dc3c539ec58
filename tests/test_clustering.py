"""Clustered tables: files skipped by filters on each clustering column."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meshpulse.operators.clustering import interleaved, with_curve_position
from meshpulse.plans import maintenance
from meshpulse.schemas import SILVER_PARTITIONS
from meshpulse.sources import lake
from tests.test_laws import same_rows, scratch


def files_hit(path, column, value):
    """Data files whose statistics allow ``value`` in ``column``, and all data files."""
    hit = total = 0
    for name in glob.glob(f"{path}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(name).metadata
        at = [meta.schema.column(i).name for i in range(meta.num_columns)].index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        total += 1
        hit += any(s.min <= value <= s.max for s in stats)
    return hit, total


def test_a_filter_on_either_column_skips_files(spark):
    rows = spark.range(120_000).select(
        F.lit("2026-03-01").alias("event_date"), F.lit("t1").alias("tenant_id"),
        F.format_string("device-%05d", F.pmod(F.xxhash64("id"), F.lit(3000))).alias("device_id"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(86_400))).alias("second"), F.col("id"),
    )
    path = f"{scratch()}/events"
    lake.append(rows, path, SILVER_PARTITIONS)
    maintenance.cluster(spark, path, SILVER_PARTITIONS, ["device_id", "second"], rows.schema, target_bytes=20_000)
    assert same_rows(lake.read(spark, path, rows.schema, SILVER_PARTITIONS), rows)
    for column, value in (("device_id", "device-01234"), ("second", 40_000)):
        hit, total = files_hit(path, column, value)
        assert total > 40 and hit <= total / 3, (column, hit, total)


def test_bits_are_taken_in_turn(spark):
    row = spark.range(1).select(interleaved([F.lit(0b101).cast("long"), F.lit(0b011).cast("long")]).alias("place")).first()
    assert row["place"] == 0b100111


def test_nulls_and_empty_tables_have_a_place(spark):
    day = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame(
        [(None, "a", "d1", day), ("", "a", None, None), (None, None, None, None), (None, None, None, None), ("x", "a", "d2", None)],
        "tenant_id string, event_date string, device_id string, at timestamp",
    )
    placed = with_curve_position(rows, SILVER_PARTITIONS, ["device_id", "at"], "place")
    assert placed.where("place IS NULL").count() == 0
    assert same_rows(placed.drop("place"), rows)
    assert with_curve_position(rows.limit(0), SILVER_PARTITIONS, ["device_id", "at"], "place").count() == 0
