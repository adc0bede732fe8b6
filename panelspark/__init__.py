"""panelspark: standardise, screen and merge multi-country questionnaire data on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expression helpers (``functions``), readers and writers (``sources``), composite jobs
and registered queries (``plans``) and a streaming ingest job (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
