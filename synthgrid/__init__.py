"""synthgrid: seeded, partition-independent generation and checking of metering data on Spark.

Subpackages: ``functions`` (keyed draws, text rules), ``operators`` (table
operators), ``sources`` (CSV I/O), ``plans`` (jobs over the metering tables),
``streaming`` (Structured Streaming jobs).  ``synthgrid.jobs`` wraps each job
as ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
