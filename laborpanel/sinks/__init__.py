"""Writers: Parquet and CSV datasets, per-period partitions, compaction, lake zones, catalog tables."""
