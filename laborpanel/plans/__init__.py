"""End-to-end jobs: ingest, enrich, publish, backfill, merge, refresh and report bindings."""
