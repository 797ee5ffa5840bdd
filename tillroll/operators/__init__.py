"""Reusable DataFrame transformations that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.schema import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Union tables with different schemas, adding ``table_name`` and nulls for missing columns."""
    labelled_dfs = (
        df.withColumn("table_name", lit(table.name)) for table, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
