"""End-to-end jobs: reports, daily summary maintenance, retention, ingest and exports."""
