"""Exact deduplication that shuffles only texts which may have a copy.

A first pass counts hits per cell of a Bloom filter with one hash function.
Cells hit twice or more form a second, sparse filter. The second pass tests
every row against it: rows in a cell hit once have no copy and pass straight
through, the others are grouped by the digest of their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshpulse.llm.frames import boxed, documents, pin, power_of_two, unboxed

CELLS_PER_ROW = 16
#: Bounds the broadcast filter to FILTER_BITS / 64 rows of two longs (64 MB). With more rows than
#: FILTER_BITS / CELLS_PER_ROW the filter passes more rows on to the exact grouping; the result stays exact.
FILTER_BITS = 1 << 28


def repeated_cells(hashes: DataFrame, cells: int) -> DataFrame:
    """Cells hit by two or more rows of ``hashes`` (column ``h``), as 64-bit words of a bitmap."""
    cell = F.pmod("h", F.lit(cells))
    hit_twice = hashes.groupBy(cell.alias("cell")).count().where("count > 1")
    return hit_twice.groupBy(F.expr("cell div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(cell % 64 AS INT)))").alias("bits")
    )


def _marked(docs: DataFrame, filter_bits: int) -> DataFrame:
    """``row, keep_id, group_size, kept, sha`` for every row of ``docs``."""
    cells = min(filter_bits, power_of_two(CELLS_PER_ROW * docs.count() + 64))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = boxed(docs).withColumn("h", F.xxhash64(text))
    seen_twice = F.broadcast(pin(repeated_cells(rows.select("h"), cells)))
    tested = (
        rows.withColumn("cell", F.pmod("h", F.lit(cells)))
        .join(seen_twice, F.expr("cell div 64") == F.col("word"), "left")
        .withColumn("suspect", F.expr("coalesce(getbit(bits, CAST(cell % 64 AS INT)) = 1, false)"))
        .select("row", "suspect", F.sha2(text, 256).alias("sha"))
    )
    alone = tested.where(~F.col("suspect")).select(
        "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    suspects = tested.where("suspect").drop("suspect")
    groups = pin(
        suspects.groupBy(F.col("sha").alias("group_sha"))
        .agg(F.max("row.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    same_id = Window.partitionBy("sha", "row.doc_id").orderBy(F.xxhash64("row"))
    grouped = suspects.withColumn("nth", F.row_number().over(same_id)).join(groups, F.col("sha") == F.col("group_sha"))
    kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return alone.unionByName(grouped.select("row", "keep_id", "group_size", kept.alias("kept"), "sha"))


def mark_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are carried along, and
    one named like a result column is replaced. Texts are equal when identical;
    NULL counts as the empty text. The row with the largest ``doc_id`` of equal
    texts is kept (NULL ids last); of several rows with that same id, one. An
    empty table gives an empty result.
    """
    return unboxed(_marked(docs, filter_bits), docs.columns, {
        "keep_id": F.col("keep_id"), "group_size": F.col("group_size"), "kept": F.col("kept"), "text_sha256": F.col("sha"),
    })


def drop_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text (the one ``mark_copies`` keeps), columns unchanged."""
    return unboxed(_marked(docs, filter_bits).where("kept"), docs.columns, {})


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies and whether this one is kept."""
    return mark_copies(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
