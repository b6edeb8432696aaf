"""reelflow: video-viewing event analytics on Apache Spark.

Events of a video service (starts, pauses, finishes, likes, searches) are
validated, decoded from JSON or Avro messages, landed in a day-partitioned
event table, folded into mergeable per-batch daily rollup states, and turned
into five daily metrics (active users, average watch time, top titles,
start-to-finish conversion and day-1/day-7 retention) that are upserted into
a keyed metrics table.

Sub-packages:

* ``functions``  column expressions (UTC days, time parsing, Avro bytes, JSON checks)
* ``operators``  pure DataFrame -> DataFrame building blocks shared by batch and streaming
* ``sources``    table layouts, readers and writers, message codecs, the metrics store
* ``plans``      runnable jobs that read a folder of tables and return a DataFrame
* ``streaming``  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
