"""starload: incremental star-schema analytics on timestamped trip records, built on Spark.

Uploaded trip files land as batches. Each batch is copied to a columnar raw layer, its
region and datasource labels become hash-keyed dimension members, and its trips are
counted per region, datasource and clock hour into an additive fact. Reports read the
star schema; a status log records every load step.

Sub-packages:

* ``functions``  column expressions (label folding, surrogate keys, time buckets, checks)
* ``operators``  DataFrame-to-DataFrame building blocks (star, merge, reports, quality, log)
* ``sources``    readers and writers (CSV landing, raw layer, curated tables, JDBC, catalog)
* ``plans``      jobs over a folder of input tables: loads, reports and checks
* ``streaming``  Structured Streaming versions of the loads and the live status
"""

__version__ = "0.1.0"
