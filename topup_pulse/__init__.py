"""Recharge (mobile top-up) KPI monitoring on Spark.

Reads JSON notification logs from a message topic, as a table or a stream, turns
recharge notifications into order facts and reports order counts, success rates,
revenue and latency by day, hour, minute and region.  Results are laid out for a
key-value store and delivered without double counting.

Modules:

* ``functions`` - column expressions (JSON fields, decimal text, wall-clock times).
* ``sources``   - readers for the topic, the region dimension, offset stores, the KPI store.
* ``operators`` - DataFrame-to-DataFrame transformations shared by batch and streaming.
* ``sinks``     - writers for the key-value store, relational stores and landed tables.
* ``streaming`` - Structured Streaming jobs built on ``foreachBatch``.
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
