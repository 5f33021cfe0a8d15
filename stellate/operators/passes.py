"""Counting how often a job reads through its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class SourcePasses:
    """Counts the rows that a job's actions draw from a source.

    Every action takes the source through :meth:`watch`, which counts its rows as
    they pass.  Filters and column pruning above the source still reach the scan
    when the source is watched after its own filter.
    """

    def __init__(self) -> None:
        self._seen: list[Observation] = []

    def watch(self, source: DataFrame) -> DataFrame:
        """``source`` for one action, which has to follow."""
        self._seen.append(Observation())
        return source.observe(self._seen[-1], F.count(F.lit(1)).alias("rows"))

    def rows(self) -> int:
        """Rows read by all actions so far."""
        return sum(int(o.get["rows"]) for o in self._seen)

    def passes(self, source_rows: int) -> float:
        """Rows read, as a multiple of the source's own number of rows."""
        return self.rows() / source_rows if source_rows else float(len(self._seen))
