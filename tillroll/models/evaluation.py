"""Shared model evaluation utilities: the holdout period and a result type with metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillroll.sources.outbox import Target, publish
from tillroll.sources.tables import create_summary_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output rows and evaluation metrics.

    ``table`` holds the metrics when they have more than one value per name.
    """

    model: str
    rows: DataFrame
    metrics: dict
    table: DataFrame | None = None

    def reported(self, target: Target) -> DataFrame:
        """Publish the metrics to ``target`` as ``<model>_figures`` and return the output rows."""
        spark = self.rows.sparkSession
        metrics_df = self.table
        if metrics_df is None:
            metrics_df = create_summary_df(
                spark, self.metrics.items(), "figure string, value double"
            )
        with publish(spark, target) as outbox:
            outbox.write(f"{self.model}_figures", metrics_df.coalesce(1))
        log.info("%s: %s", self.model, self.metrics)
        return self.rows


def holdout_start(end_date: date, days: int) -> date:
    """Return the start of a holdout period of ``days`` days ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)
