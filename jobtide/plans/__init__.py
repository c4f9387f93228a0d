"""Batch queries and jobs. Each takes a SparkSession and the export path, and returns a DataFrame.

Jobs that write output also take an `output_dir`. Each module has a companion `<module>_sql.py` with
DuckDB reference queries for its exact results, and the tests compare the two.
"""
