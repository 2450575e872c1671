"""End-to-end jobs. Each takes a SparkSession and a data folder and returns its main result as a DataFrame.

Jobs that write reports also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
