"""Built-in queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries connect the plans and jobs to the input tables. Any output tables are written to a new directory under
``spark.checkpoint.dir``, so running a query never modifies the data directory.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant with a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""
