"""logtide: log and event analytics on Spark.

The same DataFrame transformations serve bounded tables and Structured
Streaming: click logs become daily course and referring-host counters, nested
app telemetry becomes daily per-package counters, text lines become word
counts, and visit lines are filtered against a blacklist.  Sources and sinks
sit at the edges (files, message topics, sockets, JDBC, keyed Parquet tables);
everything in between is a pure ``DataFrame -> DataFrame`` or
``Column -> Column`` function.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
