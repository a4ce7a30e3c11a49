"""quarry: warehouse and event analytics as plain PySpark DataFrame functions.

Every operator takes and returns DataFrames (or Columns) and leaves planning
to Catalyst and adaptive execution.

* :mod:`quarry.sources`: table loading, file, catalog, JDBC, keyed-table,
  document-index and sorted-set readers and writers.
* :mod:`quarry.functions`: column expressions (strict parsing, number text,
  JSON fields, dates, user functions).
* :mod:`quarry.operators`: joins, aggregates, windows, partition-level
  functions and MLlib helpers that Spark has no single call for.
* :mod:`quarry.plans`: the jobs; each reads a folder of Parquet tables and
  returns a DataFrame.
* :mod:`quarry.streaming`: event-time word counts and micro-batch indexing.

``python -m quarry module:job folder out`` runs one job and writes its result.
"""

__version__ = "0.1.0"
