"""Validation of bronze rows: split, quarantine, per-rule counts and summaries.

All counts for a batch come from a single aggregation pass, so validating a
batch costs one scan no matter how many rules there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshpulse.functions.quality import (
    CRITICAL,
    QualityRule,
    failed_rules,
    passes_blocking,
    ts_lit,
)

FAILED_RULES_COLUMN = "_dq_failed_rules"


class CriticalQualityError(RuntimeError):
    """Raised before any write when a CRITICAL rule fired and the gate is on."""


def clean_rows(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """Rows failing no blocking rule, in the input schema."""
    return df.filter(passes_blocking(rules))


def quarantine_rows(
    df: DataFrame, rules: list[QualityRule], quarantined_at: dt.datetime | None = None
) -> DataFrame:
    """Rows failing at least one blocking rule, with the failed rule names and a stamp.

    ``quarantined_at`` defaults to the current time of the query.
    """
    stamp = ts_lit(quarantined_at) if quarantined_at is not None else F.current_timestamp()
    return (
        df.filter(~passes_blocking(rules))
        .withColumn(FAILED_RULES_COLUMN, failed_rules(rules))
        .withColumn("_quarantined_at", stamp)
    )


def _violation_aggs(rules: list[QualityRule]) -> list:
    return [F.count_if(~r.passes()).alias(f"v{i}") for i, r in enumerate(rules)]


def rule_violations(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """One row per rule (rule, severity, violations), warnings included, zeros kept."""
    counts = df.agg(*_violation_aggs(rules))
    stack = ", ".join(
        f"'{r.name}', '{r.severity}', v{i}" for i, r in enumerate(rules)
    )
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, severity, violations)"
    ).select("rule", "severity", F.col("violations").cast("bigint"))


def quality_summary(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """One row: total, passed, quarantined and critical_failures.

    ``critical_failures`` sums the violations of CRITICAL rules, so a row
    failing two of them counts twice.
    """
    critical = [r for r in rules if r.severity == CRITICAL]
    crit_sum = F.lit(0).cast("bigint")
    for r in critical:
        crit_sum = crit_sum + F.count_if(~r.passes())
    blocked = F.count_if(~passes_blocking(rules))
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - blocked).alias("passed"),
        blocked.alias("quarantined"),
        crit_sum.alias("critical_failures"),
    )


def critical_gate(summary: DataFrame | dict, fail_on_critical: bool) -> None:
    """Abort when the gate is on and any CRITICAL rule fired.

    Takes the one-row summary (or its ``asDict()``); reading it is one small
    action over an already aggregated row.
    """
    if not fail_on_critical:
        return
    row = summary if isinstance(summary, dict) else summary.first().asDict()
    if row["critical_failures"] and row["critical_failures"] > 0:
        raise CriticalQualityError(
            f"{row['critical_failures']} CRITICAL rule violations in batch; nothing written"
        )


# Limits on violation rates, as fractions of all rows.
DEFAULT_THRESHOLDS = {
    "null_device_id_pct": ("device_id_not_null", 0.01),
    "invalid_signal_pct": ("signal_strength_in_range", 0.05),
    "future_timestamp_pct": ("event_timestamp_not_future", 0.0),
}


def threshold_check(
    df: DataFrame,
    rules: list[QualityRule],
    thresholds: dict[str, tuple[str, float]] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare selected violation rates with limits and flag breaches, in one pass."""
    by_name = {r.name: r for r in rules}
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, (_check, (rule, _lim)) in enumerate(thresholds.items()):
        aggs.append(F.count_if(~by_name[rule].passes()).alias(f"v{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(
        f"'{check}', v{i}, cast({lim!r} as double)"
        for i, (check, (_rule, lim)) in enumerate(thresholds.items())
    )
    out = counts.selectExpr(
        "total", f"stack({len(thresholds)}, {stack}) as (check_name, violations, threshold)"
    )
    rate = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.col("violations") / F.col("total")
    )
    return out.select(
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        F.col("total").cast("bigint").alias("total"),
        rate.alias("rate"),
        F.col("threshold"),
        (rate > F.col("threshold")).alias("breached"),
    )
