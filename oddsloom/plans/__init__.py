"""Ready-to-run jobs.

Every public function takes a SparkSession and the directory of the input tables, and returns a
DataFrame. Jobs that write output also take ``out_dir``, which defaults to a scratch directory.
Each ``x_sql`` module holds the DuckDB reference queries that the tests compare module ``x`` against.
"""
