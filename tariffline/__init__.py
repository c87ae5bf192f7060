"""Spark jobs for cleaning, enriching and reporting on customs import records.

The package turns landed broker extracts of compressor imports into a typed,
deduplicated history: it converts USD values to EUR against a gap-filled daily
rate series, attributes shipments to manufacturers, removes spare parts by
catalog rules, recognises product models in free text, repairs weight-based
quantities, checks new batches for drift and publishes period reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans and runs the whole chain.
"""

__version__ = "0.1.0"
