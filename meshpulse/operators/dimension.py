"""The versioned (type 2) device dimension.

A version is ``[valid_from, valid_to)``; ``valid_to`` NULL means open. Merging a
snapshot closes current versions whose attributes differ and opens a new one,
and ignores snapshots that are not newer than the device's current version.

Merges are set-based: a device's snapshots are ordered with a window over at
most one row per device and snapshot date, never over its events, so a device
that sends a tenth of all events costs no more here than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshpulse.functions.keys import device_sk, row_hash
from meshpulse.schemas import DIM_COLUMNS, TRACKED_ATTRIBUTES

DEVICE_KEY = ["tenant_id", "device_id"]


def _latest_order() -> Column:
    # Latest event first by time, then by the greatest event_id (NULL lowest).
    return F.struct(F.col("event_timestamp"), F.col("event_id"))


def latest_snapshot(silver: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One source row per device (and per ``extra_keys`` value, e.g. a date).

    Attributes come from the device's latest event, NULLs kept as they are.
    ``max_by`` aggregates partially before the shuffle, so a hot device is
    reduced map-side to one row per input partition.
    """
    keys = DEVICE_KEY + (extra_keys or [])
    latest = silver.groupBy(*keys).agg(
        F.max_by(F.struct(*TRACKED_ATTRIBUTES, "event_timestamp"), _latest_order()).alias("s")
    )
    out = latest.select(*keys, *[F.col(f"s.{a}").alias(a) for a in TRACKED_ATTRIBUTES],
                        F.col("s.event_timestamp").alias("valid_from"))
    return out.select(
        device_sk().alias("device_sk"),
        "device_id",
        "tenant_id",
        *TRACKED_ATTRIBUTES,
        "valid_from",
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        row_hash().alias("row_hash"),
        *(extra_keys or []),
    )


def latest_attributes(silver: DataFrame) -> DataFrame:
    """Per device: latest event time and the last non-NULL value of each attribute, separately."""
    aggs = [F.max("event_timestamp").alias("latest_event_ts")]
    for a in TRACKED_ATTRIBUTES:
        aggs.append(
            F.max_by(F.col(a), F.when(F.col(a).isNotNull(), _latest_order())).alias(a)
        )
    return silver.groupBy(*DEVICE_KEY).agg(*aggs)


def merge_snapshots(dim: DataFrame, snapshots: DataFrame, order_col: str = "valid_from") -> DataFrame:
    """Merge one or more snapshots per device into the dimension, in ``order_col`` order.

    Equivalent to merging the snapshots one after another: per device, a
    snapshot is applied only if its ``valid_from`` is after every current
    version's; an applied snapshot closes the current versions with another
    hash (``valid_to`` = its ``valid_from``) and becomes a new current version
    unless a current version already has its hash. Absent devices and closed
    versions are untouched. With one snapshot per device this is a single
    merge; replaying an applied snapshot changes nothing.

    After the first applied snapshot every current version of a device
    carries that snapshot's hash, so later snapshots open a version exactly
    when their hash differs from the previous snapshot's. All of it comes
    from one window pass over the applied snapshots (at most one row per
    device and snapshot), without self-joins.
    """
    current = dim.filter(F.col("is_current"))
    newest = current.groupBy(*DEVICE_KEY).agg(F.max("valid_from").alias("_m0"))
    current_hashes = current.select(*DEVICE_KEY, "row_hash").distinct().withColumn("_held", F.lit(True))
    applied = (
        snapshots.select(*DIM_COLUMNS, order_col) if order_col not in DIM_COLUMNS else snapshots.select(*DIM_COLUMNS)
    ).join(newest, DEVICE_KEY, "left").filter(
        F.col("_m0").isNull() | (F.col("valid_from") > F.col("_m0"))
    ).join(current_hashes, DEVICE_KEY + ["row_hash"], "left")

    seq = Window.partitionBy(*DEVICE_KEY).orderBy(F.col(order_col), F.col("valid_from"))
    whole = Window.partitionBy(*DEVICE_KEY)
    later = seq.rowsBetween(1, Window.unboundedFollowing)
    staged = applied.withColumn("_seq", F.row_number().over(seq)).withColumn(
        "_prev_hash", F.lag("row_hash").over(seq)
    )
    staged = staged.withColumn(
        "_new",
        F.when(F.col("_seq") == 1, F.col("_held").isNull()).otherwise(F.col("row_hash") != F.col("_prev_hash")),
    )
    staged = staged.select(
        *DIM_COLUMNS,
        "_seq",
        "_new",
        F.first(F.when(F.col("_new"), F.col("valid_from")), ignorenulls=True).over(later).alias("_next_new_from"),
        F.max(F.when(F.col("_seq") == 1, F.col("valid_from"))).over(whole).alias("_first_from"),
        F.max(F.when(F.col("_seq") == 1, F.col("row_hash"))).over(whole).alias("_first_hash"),
        F.min(F.when(F.col("_new"), F.col("valid_from"))).over(whole).alias("_first_new_from"),
    )
    versions = staged.filter(F.col("_new")).select(
        "device_sk", *DEVICE_KEY, *TRACKED_ATTRIBUTES, "valid_from",
        F.col("_next_new_from").alias("valid_to"),
        F.col("_next_new_from").isNull().alias("is_current"),
        "row_hash",
    )
    changes = staged.filter(F.col("_seq") == 1).select(*DEVICE_KEY, "_first_from", "_first_hash", "_first_new_from")

    t = dim.join(changes, DEVICE_KEY, "left")
    close_at = F.when(
        F.col("is_current") & F.col("_first_from").isNotNull(),
        F.when(F.col("row_hash") != F.col("_first_hash"), F.col("_first_from")).otherwise(
            F.col("_first_new_from")
        ),
    )
    updated = t.select(
        "device_sk", *DEVICE_KEY, *TRACKED_ATTRIBUTES, "valid_from",
        F.coalesce(close_at, F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & close_at.isNull()).alias("is_current"),
        "row_hash",
    )
    return updated.select(*DIM_COLUMNS).unionByName(versions.select(*DIM_COLUMNS))


def merge_snapshot(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot (one row per device) into the dimension."""
    return merge_snapshots(dim, snapshot.select(*DIM_COLUMNS))


def point_in_time_attributes(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Give each event the attributes of the version valid at its time.

    The version is resolved once per distinct (tenant, device, time), choosing
    the greatest ``valid_from`` (ties by greatest ``row_hash``, then
    ``device_sk``, so the pick is deterministic) among versions
    with ``valid_from <= t < valid_to``; events then pick it up by an equi-join,
    so repeated events need no row identity. Spark picks the join strategy from
    runtime sizes (adaptive execution) and splits skewed devices.
    """
    instants = events.select(*DEVICE_KEY, "event_timestamp").distinct()
    versions = dim.select(
        *DEVICE_KEY,
        F.col("valid_from").alias("v_from"),
        F.col("valid_to").alias("v_to"),
        F.struct(
            "device_sk",
            F.col("device_model").alias("dim_device_model"),
            F.col("firmware_version").alias("dim_firmware_version"),
            F.col("geo_region").alias("dim_geo_region"),
            F.col("valid_from").alias("version_valid_from"),
        ).alias("v"),
        "row_hash",
    )
    cond = (
        (instants["tenant_id"] == versions["tenant_id"])
        & (instants["device_id"] == versions["device_id"])
        & (versions["v_from"] <= instants["event_timestamp"])
        & (versions["v_to"].isNull() | (instants["event_timestamp"] < versions["v_to"]))
    )
    resolved = (
        instants.join(versions, cond, "inner")
        .groupBy(instants["tenant_id"], instants["device_id"], instants["event_timestamp"])
        .agg(F.max_by("v", F.struct(versions["v_from"], versions["row_hash"], F.col("v.device_sk"))).alias("v"))
    )
    out = events.join(resolved, DEVICE_KEY + ["event_timestamp"], "left")
    return out.select(
        "event_id", "tenant_id", "device_id", "event_timestamp",
        "v.device_sk", "v.dim_device_model", "v.dim_firmware_version", "v.dim_geo_region",
        "v.version_valid_from",
    )


def integrity_violations(dim: DataFrame) -> DataFrame:
    """Devices whose versions break the dimension's rules.

    Per device: current_rows, open_rows, inverted_rows (valid_to < valid_from),
    overlapping_pairs and bad_hash_rows. Overlapping pairs are counted with a
    sweep over interval starts and ends (a running count of open intervals at
    each start), linear in the number of versions rather than pairwise.
    """
    per_device = dim.groupBy(*DEVICE_KEY).agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted_rows"),
        F.count_if(
            ~(F.col("device_sk").eqNullSafe(device_sk()) & F.col("row_hash").eqNullSafe(row_hash()))
        ).alias("bad_hash_rows"),
    )
    # Non-empty, non-inverted intervals; an empty [t, t) meets nothing.
    live = dim.filter(
        F.col("valid_from").isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )
    starts = live.select(*DEVICE_KEY, F.col("valid_from").alias("t"), F.lit(1).alias("kind"),
                         F.lit(1).alias("delta"), F.col("row_hash").alias("tie"))
    ends = live.filter(F.col("valid_to").isNotNull()).select(
        *DEVICE_KEY, F.col("valid_to").alias("t"), F.lit(0).alias("kind"),
        F.lit(-1).alias("delta"), F.col("row_hash").alias("tie"),
    )
    # Ends sort before starts at the same instant: half-open intervals that
    # touch do not overlap.
    sweep = Window.partitionBy(*DEVICE_KEY).orderBy("t", "kind", "tie").rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_before = starts.unionByName(ends).withColumn(
        "open_before", F.coalesce(F.sum("delta").over(sweep), F.lit(0))
    )
    overlaps = open_before.filter(F.col("kind") == 1).groupBy(*DEVICE_KEY).agg(
        F.sum("open_before").cast("bigint").alias("overlapping_pairs")
    )
    out = per_device.join(overlaps, DEVICE_KEY, "left").select(
        *DEVICE_KEY,
        F.col("current_rows").cast("bigint"),
        F.col("open_rows").cast("bigint"),
        F.col("inverted_rows").cast("bigint"),
        F.coalesce(F.col("overlapping_pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs"),
        F.col("bad_hash_rows").cast("bigint"),
    )
    # An open row is normal (the current version), so open_rows is reported
    # but does not flag a device by itself.
    return out.filter(
        (F.col("current_rows") != 1)
        | (F.col("inverted_rows") > 0)
        | (F.col("overlapping_pairs") > 0)
        | (F.col("bad_hash_rows") > 0)
    )


def point_in_time_coverage(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Per tenant: events, events with no dimension version valid at their time, and that share."""
    matched = point_in_time_attributes(events, dim)
    out = matched.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("device_sk").isNull()).alias("unmatched_events"),
    )
    return out.select(
        "tenant_id",
        "events",
        "unmatched_events",
        F.round(F.col("unmatched_events").cast("double") * 100.0 / F.col("events"), 2).alias("unmatched_pct"),
    )
