"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.schema import ORDER_ITEMS, Table
from tillroll.sources.database import Database


class StagedFailure(Exception):
    """A failure deliberately injected by a test."""


class PartialWriteFailure(Database):
    """Simulate a partial write by inserting the orders and one order line, then raising."""

    def insert(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        if ORDER_ITEMS not in dfs_by_table:
            return super().insert(dfs_by_table)
        super().insert(
            {**dfs_by_table, ORDER_ITEMS: dfs_by_table[ORDER_ITEMS].limit(1)}
        )
        raise StagedFailure
