"""Readers: named tables, interchange CSV, raw-zone Parquet, workbooks and the period manifest."""
