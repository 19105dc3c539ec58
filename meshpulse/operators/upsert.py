"""Upsert of a silver batch into the partitioned silver table.

A batch row replaces the stored row with the same (tenant_id, event_id) when
it is later by (ingest time, content hash); an identical replay therefore
changes nothing, and the result does not depend on how bronze was split into
batches. Rows without an event_id never match; they are inserted unless an
identical row is already stored.

The batch touches the partitions receiving batch rows and those losing a
replaced row (a correction can move an event to another date). Only the latter
need their stored rows written again; the others just gain files. The stored
table is read twice, as keys to find matches and as the rows of the partitions
to rewrite. Lists of partitions are broadcast, so stored rows stay in place and
Spark can prune partitions dynamically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshpulse.operators.silver import EVENT_KEY, SILVER_CONTENT_COLUMNS, content_hash
from meshpulse.schemas import SILVER_COLUMNS, SILVER_PARTITIONS

ORDER = ["_source_ingest_ts", "_h"]

# Keys that a join may broadcast; about 100 MB in memory.
FEW_KEYS = 500_000


def _later(a_ts, a_h, b_ts, b_h):
    return (a_ts > b_ts) | ((a_ts == b_ts) & (a_h > b_h))


def are_few(keys: DataFrame) -> bool:
    return keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS


def few(keys: DataFrame) -> DataFrame:
    """``keys``, a checkpoint, marked for broadcast unless there are many, so that the other side of a join stays in place."""
    return F.broadcast(keys) if are_few(keys) else keys


def stored_keys_in(t_keys: DataFrame, b_keys: DataFrame) -> DataFrame:
    """Rows of ``t_keys`` whose event key is in ``b_keys``.

    A load usually brings few events again. So for many keys, only their 64-bit
    hashes are shuffled at first, and just keys with a hash on both sides are compared.
    """
    if are_few(b_keys):
        return t_keys.join(F.broadcast(b_keys), EVENT_KEY, "left_semi")
    t_keys, b_keys = (keys.withColumn("_k", F.xxhash64(*EVENT_KEY)) for keys in (t_keys, b_keys))
    shared = few(t_keys.select("_k").join(b_keys.select("_k"), "_k", "left_semi").distinct().checkpoint())
    again = b_keys.join(shared, "_k", "left_semi").select(*EVENT_KEY)
    return t_keys.join(shared, "_k", "left_semi").drop("_k").join(again, EVENT_KEY, "left_semi")


def matched_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows with a key of the batch: ``_old_date, _old_ts`` and, where needed to break a tie, ``_old_h``."""
    # Matching reads only four narrow columns of the stored table.
    t_keys = target.filter(F.col("event_id").isNotNull()).select(
        *EVENT_KEY,
        F.col("event_date").alias("_old_date"),
        F.col("_source_ingest_ts").alias("_old_ts"),
    )
    matched = stored_keys_in(t_keys, batch.select(*EVENT_KEY)).checkpoint()
    # Content hashes of stored rows are needed only to break exact ingest-time
    # ties (a replayed batch); they are read from the tied rows' partitions only.
    ties = (
        batch.select(*EVENT_KEY, "_source_ingest_ts").join(few(matched), EVENT_KEY)
        .filter(F.col("_source_ingest_ts") == F.col("_old_ts"))
        .select(*EVENT_KEY, F.col("_old_date").alias("event_date")).distinct().checkpoint()
    )
    if ties.isEmpty():
        return matched.withColumn("_old_h", F.lit(None).cast("bigint"))
    old_hashes = (
        target.join(F.broadcast(ties.select(*SILVER_PARTITIONS).distinct()), SILVER_PARTITIONS, "left_semi")
        .select(*EVENT_KEY, "event_date", content_hash().alias("_old_h"))
        .join(few(ties), EVENT_KEY + ["event_date"], "left_semi").drop("event_date")
    )
    return matched.join(old_hashes, EVENT_KEY, "left").checkpoint()


def incoming_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows to write, with ``_action`` (inserted or replacing) and ``_old_date``.

    ``_old_date`` is the partition date of the stored row a replacing row
    supersedes. Materialise the result once when it feeds several steps.
    """
    b = batch.withColumn("_h", content_hash())
    matched = matched_rows(target, batch)
    keyed = b.filter(F.col("event_id").isNotNull()).join(few(matched), EVENT_KEY, "left")
    wins = F.col("_old_ts").isNull() | _later(
        F.col("_source_ingest_ts"), F.col("_h"), F.col("_old_ts"), F.col("_old_h")
    )
    keyed = keyed.filter(F.coalesce(wins, F.lit(False))).withColumn(
        "_action", F.when(F.col("_old_ts").isNull(), "inserted").otherwise("replacing")
    )
    stored = target.filter(F.col("event_id").isNull()).select(*SILVER_CONTENT_COLUMNS).distinct()
    new = b.filter(F.col("event_id").isNull()).dropDuplicates(SILVER_CONTENT_COLUMNS)
    same = None
    for c in SILVER_CONTENT_COLUMNS:
        eq = new[c].eqNullSafe(stored[c])
        same = eq if same is None else same & eq
    unkeyed = (
        new.join(stored, same, "left_anti")
        .withColumn("_old_date", F.lit(None).cast("string"))
        .withColumn("_action", F.lit("inserted"))
    )
    incoming = keyed.select(*SILVER_COLUMNS, "_action", "_old_date").unionByName(
        unkeyed.select(*SILVER_COLUMNS, "_action", "_old_date")
    )
    return incoming


def replaced_keys(incoming: DataFrame) -> DataFrame:
    """Keys and old partition dates of stored rows superseded by the batch."""
    return incoming.filter(F.col("_action") == "replacing").select(
        *EVENT_KEY, F.col("_old_date").alias("event_date")
    )


def touched_partitions(incoming: DataFrame) -> DataFrame:
    """Partitions receiving batch rows or losing a replaced row."""
    return (
        incoming.select(*SILVER_PARTITIONS)
        .unionByName(replaced_keys(incoming).select(*SILVER_PARTITIONS))
        .distinct()
    )


def losing_partitions(incoming: DataFrame) -> DataFrame:
    """Partitions that lose a stored row to the batch."""
    return replaced_keys(incoming).select(*SILVER_PARTITIONS).distinct()


def rewritten_rows(target: DataFrame, received: DataFrame, replaced: DataFrame, touched: DataFrame) -> DataFrame:
    """New content of the touched partitions: stored rows not ``replaced`` plus the ``received`` batch rows."""
    kept = (
        target.join(F.broadcast(touched), SILVER_PARTITIONS, "left_semi")
        .join(replaced, EVENT_KEY + ["event_date"], "left_anti")
    )
    return kept.select(*SILVER_COLUMNS).unionByName(received.select(*SILVER_COLUMNS))


def plan_upsert(target: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Work out an upsert without writing: incoming rows, replaced keys, touched partitions, new rows."""
    incoming = incoming_rows(target, batch)
    touched = touched_partitions(incoming)
    return {
        "incoming": incoming,
        "replaced": replaced_keys(incoming),
        "touched": touched,
        "rows": rewritten_rows(target, incoming, replaced_keys(incoming), touched),
    }


def touched_partition_report(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per touched (event_date, tenant_id): inserted, replacing, moved_out and rows_after."""
    plan = plan_upsert(target, batch)
    inc = plan["incoming"].groupBy(*SILVER_PARTITIONS).agg(
        F.count_if(F.col("_action") == "inserted").alias("inserted"),
        F.count_if(F.col("_action") == "replacing").alias("replacing"),
    )
    moved = (
        plan["incoming"]
        .filter((F.col("_action") == "replacing") & (F.col("_old_date") != F.col("event_date")))
        .groupBy(F.col("_old_date").alias("event_date"), "tenant_id")
        .agg(F.count(F.lit(1)).alias("moved_out"))
    )
    after = plan["rows"].groupBy(*SILVER_PARTITIONS).agg(F.count(F.lit(1)).alias("rows_after"))
    out = (
        plan["touched"]
        .join(inc, SILVER_PARTITIONS, "left")
        .join(moved, SILVER_PARTITIONS, "left")
        .join(after, SILVER_PARTITIONS, "left")
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "event_date", "tenant_id", z("inserted"), z("replacing"), z("moved_out"), z("rows_after")
    )
