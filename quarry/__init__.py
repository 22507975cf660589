"""quarry: batch analytics jobs on PySpark DataFrames.

The library turns raw, dirty delimited data (hourly station readings, keyed
text lines, fixed-width rosters, mineral deposit lists, film ratings, match
results and database catalog snapshots) into typed tables and answers the
questions a data team asks of them: rankings, step changes, word statistics,
deduplication with gapless ids, league tables, schema drift between
environments and catalog profiling.

Layout:
  functions/  Column expressions (parsing, unit conversion, tokenising, type families).
  sources/    Reading and writing tables and files (CSV, ORC, Parquet, catalogs).
  operators/  Generic DataFrame -> DataFrame building blocks.
  plans/      The jobs: one module per workload, each job a function of
              (spark, root) that reads the tables under ``root``.
  streaming/  Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
