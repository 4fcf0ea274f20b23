"""Metrics collected during a write, avoiding a second pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class WriteMetrics:
    """Named aggregates over the rows of a single write.

    Observe the DataFrame after its last shuffle. Only in the final stage does Spark count a retried task exactly once.
    """

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to `df`, leaving its rows unchanged."""
        return df.observe(self._observation, *self._aggregates)

    @property
    def figures(self) -> dict:
        """The observed metrics by name, available once the write completes."""
        return self._observation.get
