"""daystar: a day-partitioned warehouse built from PySpark DataFrame operations.

The package turns daily feeds of city records (arrests as JSON pages, service
requests as CSV pages) into a dimensional warehouse on Parquet:

* ``sources``   read landed tables and raw feed pages, route and align feeds;
* ``functions`` column expressions (date parsing, surrogate keys, flags);
* ``operators`` DataFrame -> DataFrame building blocks: staging, dimension
  extraction, type-2 history, key lookups, quality checks and table writers;
* ``plans``     end-to-end jobs (landing, star loads, backfills, reports);
* ``streaming`` Structured Streaming front ends for landing and state.

Every operator is lazy and set-based; jobs write through Spark's Parquet sink.
"""

__version__ = "0.1.0"
