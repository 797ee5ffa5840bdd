"""Streaming jobs that keep stored results up to date as feed data arrives.

POS terminals send data days late and correct old tickets, so no watermark could safely finalize a
key. State is therefore stored in Parquet tables, not in the executors' state stores. The ``sql``
folder contains reference SQL for each final result, which the tests run on DuckDB.
"""
