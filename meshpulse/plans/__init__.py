"""Jobs: compositions of operators with their reads and writes.

Each public job takes ``(spark, tables_dir)``: the folder holding one Parquet
dataset per input table (``telemetry_events``, ``landing_lines``,
``device_dim``, ``batch_log``, ``file_listing``, ``tenants``).
"""
