"""starloom: an incremental star-schema warehouse on Spark.

Landed CSV feeds are validated, quarantined, typed and deduplicated into
staging, folded into Type 1 dimensions with stable surrogate keys and an
append-only fact table, and served as a denormalised sales report with
reconciliation and run-audit queries.  Every operator is a DataFrame
transformation; jobs write Parquet.
"""

__version__ = "0.1.0"
