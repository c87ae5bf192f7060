"""Readers and writers for the landed extracts, lookup tables, history and reports."""
