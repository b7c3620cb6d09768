"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Where a result can be specified exactly, `sql/<name>.sql` provides a DuckDB reference implementation, and the
tests compare the two.
"""
