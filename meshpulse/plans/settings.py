"""Run settings of the jobs: reporting instant, windows, limits and retention."""

from __future__ import annotations

import datetime as dt

# Reporting instant ("now") of the jobs, in UTC. Every window is anchored here
# so reruns of a report give the same answer.
AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)

# Split point for the late-batch scenarios: rows ingested before it form the
# earlier load, the rest arrive late.
LATE_BATCH_CUTOFF = dt.datetime(2026, 3, 25, 0, 0, 0)

# Report windows.
INGEST_WINDOW_HOURS = 24
NOISY_WINDOW_HOURS = 1
SILVER_WINDOW_DAYS = 7
GOLD_WINDOW_DAYS = 30
SILENT_DAYS = 2

# Tenant whose reports are produced by the single-tenant jobs.
REPORT_TENANT = "tenant_a"

# Retention in days per layer.
RETENTION_DAYS = {"bronze": 90, "quarantine": 180, "silver": 365, "gold": 365}

# Compaction target.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Abort a silver load when a CRITICAL rule fires (on in production).
FAIL_ON_CRITICAL = False
