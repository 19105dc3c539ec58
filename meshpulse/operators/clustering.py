"""Clustering on several columns at once: rows in the order of a Z-order curve.

Each column's values are cut into buckets of about equal size, and the bits of
the bucket numbers are interleaved. Rows next to each other on the curve are
close in every column, so a file of neighbours covers a small range of each and
a filter on any one of them skips files.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into ``2 ** BUCKET_BITS`` buckets within a partition.
BUCKET_BITS = 6
#: Rows, about, from which all bucket limits are taken. They decide where rows lie, never which rows are kept.
SAMPLED_ROWS = 200_000


def bucket_limits(rows: DataFrame, partition_cols: list[str], cluster_by: list[str]) -> DataFrame:
    """Per partition ``p0, p1, ...``, the sorted bucket limits ``limits0, limits1, ...`` of each clustering column.

    They are values of about ``SAMPLED_ROWS`` rows, so the result stays small however many partitions there are.
    """
    sample = rows.sample(min(1.0, SAMPLED_ROWS / max(1, rows.count())), seed=1)
    buckets = 1 << BUCKET_BITS

    def limits(column: str) -> Column:
        values = F.sort_array(F.collect_list(column))
        nth = F.transform(F.sequence(F.lit(1), F.lit(buckets - 1)), lambda i: F.floor(i * F.size(values) / buckets).cast("int"))
        return F.when(F.size(values) > 0, F.array_distinct(F.transform(nth, lambda i: F.get(values, i))))

    return sample.groupBy(*[F.col(c).alias(f"p{i}") for i, c in enumerate(partition_cols)]).agg(
        *[limits(c).alias(f"limits{i}") for i, c in enumerate(cluster_by)]
    )


def interleaved(buckets: list[Column]) -> Column:
    """One number from the bits of all bucket numbers in turn, the highest bits first."""
    bits = [
        F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(buckets) + len(buckets) - 1 - nth)
        for nth, bucket in enumerate(buckets)
        for bit in range(BUCKET_BITS)
    ]
    return reduce(Column.bitwiseOR, bits)


def with_curve_position(rows: DataFrame, partition_cols: list[str], cluster_by: list[str], name: str) -> DataFrame:
    """``rows`` with their place ``name`` (long) on the curve through ``cluster_by`` within their partition.

    NULLs lie in the first bucket of their column.
    """
    limits = F.broadcast(bucket_limits(rows, partition_cols, cluster_by))
    same = reduce(and_, [rows[c].eqNullSafe(limits[f"p{i}"]) for i, c in enumerate(partition_cols)], F.lit(True))

    def bucket(nth: int, column: str) -> Column:
        below = F.size(F.filter(limits[f"limits{nth}"], lambda limit: limit <= rows[column]))
        return F.when(rows[column].isNotNull() & limits[f"limits{nth}"].isNotNull(), below).otherwise(0).cast("long")

    place = interleaved([bucket(i, c) for i, c in enumerate(cluster_by)])
    return rows.join(limits, same, "left").select(*[rows[c] for c in rows.columns], place.alias(name))
