"""Built-in queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that write output use a new directory under the session's shared directory. Where a query can be expressed in
SQL, a DuckDB statement of the same name is kept alongside it as an independent check.
"""
