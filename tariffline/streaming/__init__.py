"""Structured Streaming versions of the ingest and the monthly competitor totals.

Both read landed shipment files as a file stream in arrival order (oldest
files first, up to 100 files per micro-batch by default), keep their
progress in a checkpoint and restart without losing or repeating rows.
"""
