"""skein: Spark jobs that ingest, clean, join and publish service feeds.

The package turns raw landings of JSON feeds, HTTP replies, key-value cache
writes and file uploads into typed tables, located directories, rate tables,
enriched route requests and validated object stores. Every job is a plain
function from DataFrames (or a folder of Parquet tables) to a DataFrame, so
Catalyst plans the whole job and Spark runs it at cluster scale.

Layout:

* ``functions``  column expressions (JSON reading, id parsing, byte sniffing)
* ``sources``    readers for landed tables, JSON/CSV/binary files and REST URLs
* ``operators``  DataFrame-to-DataFrame steps (dedup, joins, upserts, snapshots)
* ``sinks``      writers (Parquet, CSV, key-value stores, blob stores)
* ``plans``      the named jobs, each taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
