"""Sources and sinks: Parquet scans, date-partitioned writes, declared source schemas
and seeded synthetic source tables."""
