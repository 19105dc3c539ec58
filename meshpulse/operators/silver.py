"""Bronze-to-silver transforms: enrichment and latest-delivery deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshpulse.functions import enrich
from meshpulse.functions.quality import QualityRule, default_rules, ts_lit
from meshpulse.operators.quality import clean_rows
from meshpulse.schemas import SILVER_COLUMNS

EVENT_KEY = ["tenant_id", "event_id"]

# 64-bit hashes that a join may broadcast; about 100 MB in memory.
FEW_HASHES = 2_000_000

# Silver columns that identify a row's content; the run stamp is excluded so a
# replayed row compares equal to the one already stored.
SILVER_CONTENT_COLUMNS = [c for c in SILVER_COLUMNS if c != "_processed_timestamp"]


def _run_stamp(run_ts: dt.datetime | None):
    return ts_lit(run_ts) if run_ts is not None else F.current_timestamp()


def enrich_to_silver(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Project validated bronze rows to the 22 silver columns."""
    derived = {
        "event_date": enrich.event_date(),
        "event_hour": enrich.event_hour(),
        "signal_quality_bucket": enrich.signal_quality_bucket(),
        "throughput_ratio": enrich.throughput_ratio(),
        "health_score": enrich.health_score(),
        "error_count": enrich.error_count(),
        "_source_ingest_ts": F.col("_ingest_timestamp"),
        "_processed_timestamp": _run_stamp(run_ts),
    }
    return df.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in SILVER_COLUMNS]
    )


def content_hash(cols: list[str] = SILVER_CONTENT_COLUMNS):
    """64-bit hash of a row's content, used only to break ties deterministically."""
    return F.xxhash64(*[F.col(c) for c in cols])


def _unkeyed_content():
    """The whole content of a row without an event_id, else NULL."""
    return F.when(F.col("event_id").isNull(), F.struct(*SILVER_CONTENT_COLUMNS))


def latest_delivery(silver: DataFrame) -> DataFrame:
    """Keep one silver row per (tenant_id, event_id): the latest ingested delivery.

    Ties on ingest time are broken by a content hash so the pick is
    deterministic. Rows without an event_id have no key; identical ones are
    kept once, by adding the whole row content to the window key for them
    (exact, no hashing). One scan and one shuffle serve both cases, and Spark
    plans the ``row_number() == 1`` filter as a group limit that keeps a
    partial top-1 per key before the shuffle.
    """
    w = Window.partitionBy(*EVENT_KEY, _unkeyed_content()).orderBy(
        F.col("_source_ingest_ts").desc(), content_hash().desc()
    )
    return silver.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_delivery_of_stored(silver: DataFrame) -> DataFrame:
    """``latest_delivery`` of rows that can be read several times, such as those of a checkpoint.

    Most events are delivered once. So only key hashes are shuffled at first,
    and whole rows only where a hash repeats. Where very many repeat, all rows
    are shuffled.
    """
    rows = silver.withColumn("_k", F.xxhash64(*EVENT_KEY, _unkeyed_content()))
    repeated = rows.groupBy("_k").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_k").checkpoint()
    if repeated.count() > FEW_HASHES:
        return latest_delivery(silver)
    once = rows.join(F.broadcast(repeated), "_k", "left_anti")
    again = rows.join(F.broadcast(repeated), "_k", "left_semi")
    return once.drop("_k").unionByName(latest_delivery(again.drop("_k")))


def silver_rows(
    bronze: DataFrame,
    as_of: dt.datetime | str,
    run_ts: dt.datetime | None = None,
    rules: list[QualityRule] | None = None,
) -> DataFrame:
    """Silver as one load of the given bronze rows: validate, deduplicate, enrich."""
    rules = rules if rules is not None else default_rules(as_of)
    return latest_delivery(enrich_to_silver(clean_rows(bronze, rules), run_ts))
