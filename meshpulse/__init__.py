"""meshpulse: a PySpark engine for multi-tenant router and access-point telemetry.

Layers follow the usual lakehouse split:

* bronze -- landed JSON events, kept as delivered (``meshpulse.sources``),
* silver -- validated, deduplicated and enriched events (``meshpulse.operators``),
* gold   -- per-device, per-tenant and per-hour KPI tables (``meshpulse.operators.gold``).

Everything is a ``DataFrame -> DataFrame`` function; jobs in ``meshpulse.plans``
and ``meshpulse.streaming`` compose them and do the reads and writes.
"""

__version__ = "0.1.0"
