"""Meter and sensor analytics on Spark DataFrames and Structured Streaming.

The package turns raw meter, counter, sensor and text feeds into running
totals, window statistics, idle reports, data-quality reports and word
counts.  Every operator is a function from DataFrame to DataFrame built on
Spark's own expressions, so the same plan runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   -- typed readers for the five raw tables, batch and stream,
                   and the gateway message parser.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- batch (and stream-safe) transformations.
* ``streaming`` -- stateful stream processors and checkpointed stream jobs.
* ``sinks``     -- console, callback, text-file and upsert-table sinks.
* ``plans``     -- the named jobs, each a function of (spark, table folder).
"""

__version__ = "0.1.0"
