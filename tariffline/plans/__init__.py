"""Composed jobs: enrichment, incremental load, publishing and the scheduled run."""
