"""Jobs over a folder of input tables: the current star schema, reports, data checks, the
status log and the load jobs. Each public job takes ``(spark, tables)`` where ``tables`` is
the folder holding the input tables, and returns a DataFrame."""
