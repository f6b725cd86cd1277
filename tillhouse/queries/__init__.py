"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

They run the operators, jobs, streams and models on the input tables with standard parameters.
Queries that write tables use a new directory under `spark.checkpoint.dir`. Where a query can be
expressed in SQL, the equivalent DuckDB statement is defined next to it as `<NAME>_SQL`, and the
tests compare their results.
"""
