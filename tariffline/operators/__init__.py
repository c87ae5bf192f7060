"""DataFrame-to-DataFrame operators of the enrichment, load and reports."""
