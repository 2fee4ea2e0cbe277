"""Table-in, table-out operators built on Spark's DataFrame API."""
