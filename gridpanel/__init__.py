"""gridpanel: country-by-period electricity, emissions and economy panels on Apache Spark.

Subpackages: ``sources`` (scans, API fetches, payload decoding),
``functions`` (column expressions and SQL policy functions), ``operators``
(reusable DataFrame operators), ``plans`` (the datasets and queries) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
