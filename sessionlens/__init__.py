"""sessionlens: session analytics on game event logs, built on Spark DataFrames.

Subpackages:

* ``sources``   readers and declared schemas for the event log, labels, raw logs and rule tables
* ``functions`` shared column expressions (payload decoding, times, safe division, F1)
* ``operators`` DataFrame -> DataFrame building blocks (events, features, labels, raw logs, training)
* ``plans``     whole jobs taking ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the ingest and activity jobs
"""

__version__ = "0.1.0"
