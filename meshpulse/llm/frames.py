"""Helpers shared by the corpus operators: pinned results and columns that survive name clashes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.session import shared_root, work_dir


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Lost executors then re-read the stored rows instead of repeating the work.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def keyed(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a unique number ``key`` for each row, stored once as Parquet in the shared work folder.

    Later reads of some columns leave the others on disk, so wide columns can
    be joined back by ``key`` when the work on narrow ones is done.
    """
    return stored(df.withColumn(key, F.monotonically_increasing_id()))


def stored(df: DataFrame, *folders: str, compression: str = "snappy") -> DataFrame:
    """``df`` computed once and stored as Parquet in the shared work folder: smaller than ``pin``, read by column.

    Filters on the columns ``folders`` read only the folders with those values.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.partitionBy(*folders).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, so that helper columns cannot clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unboxed(df: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """The columns held in ``row`` again, with ``added`` behind them (replacing columns of the same name)."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def power_of_two(n: int) -> int:
    """The smallest power of two that is at least ``n``."""
    return 1 << max(0, int(n) - 1).bit_length()


def give_back_memory() -> None:
    """Return memory that Arrow holds but no longer uses to the system.

    Python workers live on from stage to stage, so what one batch or stage
    leaves unused would otherwise add to what the next one needs.
    """
    pa.default_memory_pool().release_unused()


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)
