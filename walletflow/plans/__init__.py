"""End-to-end jobs: backfill, rebuild, reports and audits over a data folder."""
