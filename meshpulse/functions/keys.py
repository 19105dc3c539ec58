"""Surrogate keys and attribute hashes of the device dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meshpulse.schemas import TRACKED_ATTRIBUTES

SEPARATOR = "||"


def device_sk(tenant: str = "tenant_id", device: str = "device_id") -> Column:
    """Lower-case hex SHA-256 of ``tenant || '||' || device``; equal for every version."""
    return F.sha2(F.concat_ws(SEPARATOR, F.col(tenant), F.col(device)), 256)


def row_hash(attrs: list[str] = TRACKED_ATTRIBUTES) -> Column:
    """SHA-256 of the tracked attributes joined by ``||``, NULL taken as ''."""
    return F.sha2(F.concat_ws(SEPARATOR, *[F.coalesce(F.col(a), F.lit("")) for a in attrs]), 256)
