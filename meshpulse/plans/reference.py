"""DuckDB reference SQL for the jobs whose result SQL states exactly.

Each ``sql/<query>.sql`` file reads the input tables registered as views under
their own names and computes what the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("meshpulse.plans") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }


def silver_reference_sql() -> dict[str, str]:
    """Reference SQL for jobs over silver rows; ``silver`` defines the view they read.

    These results carry a run-time column that SQL cannot state, so each file
    lists every other column of its job.
    """
    folder = resources.files("meshpulse.plans") / "sql_silver"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
