"""Structured Streaming versions of the workbook ingest and of the state-by-year totals."""
