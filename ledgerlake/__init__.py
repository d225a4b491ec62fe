"""ledgerlake: exact-decimal ledger reporting and day-partitioned log retention on Spark.

The package is a set of DataFrame -> DataFrame functions (``operators``,
``functions``), loaders and writers (``sources``), end-to-end jobs
(``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
