"""petrel: batch data jobs on Spark DataFrames.

Three families of work share this package:

* config-driven ingest of delimited and fixed-width text into partitioned Parquet,
* SMS rating, billing and traffic reports over hourly telecom events,
* protein XML records validated and turned into a property graph held as
  node and edge tables, with idempotent merges, lookups, deletes and SQL.

Everything is built from Spark's own expressions so the same code runs in
local mode and on a cluster.
"""

__version__ = "0.1.0"
