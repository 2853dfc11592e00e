"""skylag: late-arrival risk analytics for scheduled flights on Apache Spark.

The package is a set of DataFrame -> DataFrame operators and Column
expressions (``functions``, ``operators``), readers and writers for the
flight feed (``sources``), end-to-end jobs and reports built from them
(``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
