"""Read-only reports. Each takes a SparkSession and a source and returns a DataFrame.

The ``sql`` directory holds the reference SQL for each report, which the tests run on DuckDB.
"""
