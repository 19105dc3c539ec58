"""Severity-graded data quality rules.

A rule is a boolean ``Column`` that is true for a valid row. A test that
evaluates to NULL counts as a pass, so a NULL ``event_timestamp`` fails only
the not-null rule and never the not-in-the-future rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL = "CRITICAL"
ERROR = "ERROR"
WARN = "WARN"
BLOCKING = (CRITICAL, ERROR)

# How far a device clock may run ahead of "now" before a reading is rejected.
FUTURE_TOLERANCE = dt.timedelta(minutes=5)


@dataclass(frozen=True)
class QualityRule:
    """One named check. ``predicate`` is true for rows that pass."""

    name: str
    severity: str
    description: str
    predicate: Column

    @property
    def blocking(self) -> bool:
        return self.severity in BLOCKING

    def passes(self) -> Column:
        """True unless the predicate is definitely false (NULL passes)."""
        return F.coalesce(self.predicate, F.lit(True))


def as_timestamp(as_of: dt.datetime | str) -> dt.datetime:
    """Normalise an ``as_of`` argument to a naive-UTC ``datetime``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.lit(as_timestamp(value).replace(tzinfo=dt.timezone.utc))


def _in_range(col: str, lo: float, hi: float) -> Column:
    c = F.col(col)
    return c.isNull() | c.between(lo, hi)


def _non_negative(col: str) -> Column:
    c = F.col(col)
    return c.isNull() | (c >= 0)


def default_rules(as_of: dt.datetime | str) -> list[QualityRule]:
    """The nine graded rules for device events, in reporting order."""
    horizon = ts_lit(as_timestamp(as_of) + FUTURE_TOLERANCE)
    return [
        QualityRule(
            "device_id_not_null", CRITICAL, "device_id must be present and not blank",
            F.col("device_id").isNotNull() & (F.trim(F.col("device_id")) != ""),
        ),
        QualityRule(
            "tenant_id_not_null", CRITICAL, "tenant_id must be present",
            F.col("tenant_id").isNotNull(),
        ),
        QualityRule(
            "event_timestamp_not_null", CRITICAL, "event_timestamp must be present",
            F.col("event_timestamp").isNotNull(),
        ),
        QualityRule(
            "event_timestamp_not_future", ERROR, "event_timestamp at most 5 minutes ahead of now",
            F.col("event_timestamp") <= horizon,
        ),
        QualityRule(
            "signal_strength_in_range", ERROR, "signal_strength_dbm within [-120, 0]",
            _in_range("signal_strength_dbm", -120, 0),
        ),
        QualityRule(
            "throughput_non_negative", ERROR, "download and upload throughput not negative",
            _non_negative("throughput_mbps_down") & _non_negative("throughput_mbps_up"),
        ),
        QualityRule(
            "cpu_pct_in_range", WARN, "cpu_utilization_pct within [0, 100]",
            _in_range("cpu_utilization_pct", 0, 100),
        ),
        QualityRule(
            "memory_pct_in_range", WARN, "memory_utilization_pct within [0, 100]",
            _in_range("memory_utilization_pct", 0, 100),
        ),
        QualityRule(
            "connected_clients_non_negative", ERROR, "connected_clients not negative",
            _non_negative("connected_clients"),
        ),
    ]


def with_signal_range(rules: list[QualityRule], low: int, high: int) -> list[QualityRule]:
    """``rules`` with another accepted range of signal strength."""
    wider = QualityRule(
        "signal_strength_in_range", ERROR, f"signal_strength_dbm within [{low}, {high}]",
        _in_range("signal_strength_dbm", low, high),
    )
    return [wider if rule.name == wider.name else rule for rule in rules]


def failed_rules(rules: list[QualityRule], only_blocking: bool = True) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    chosen = [r for r in rules if r.blocking or not only_blocking]
    if not chosen:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in chosen]),
        lambda x: x.isNotNull(),
    )


def passes_blocking(rules: list[QualityRule]) -> Column:
    """True when a row fails no CRITICAL or ERROR rule."""
    cond = F.lit(True)
    for r in rules:
        if r.blocking:
            cond = cond & r.passes()
    return cond


RuleFactory = Callable[[dt.datetime | str], list[QualityRule]]
