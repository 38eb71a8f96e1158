"""High-water marks and pre-load integrity checks for a history table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import DamagedHistory, StaleLoad
from dimhistory.functions.columns import any_null
from dimhistory.operators.versions import highest_key, max_boundary_time
from dimhistory.spec import DimensionSpec


@dataclass(frozen=True)
class HighWaterMarks:
    """The history state that a load needs in addition to the open versions.

    Attributes:
        highest_key: The highest surrogate key assigned.
        last_change: The latest version start or end time, excluding the open-end sentinel.
        last_load: The time of the latest load known to be complete.
    """

    highest_key: int = 0
    last_change: str | None = None
    last_load: str | None = None

    @classmethod
    def of(cls, history: DataFrame, spec: DimensionSpec) -> HighWaterMarks:
        """Compute the high-water marks, raising ``DamagedHistory`` if a load would lose rows."""
        stats = history.agg(
            *(agg_expr.alias(name) for name, agg_expr in figures(spec).items())
        ).first()
        raise_if_corrupt(stats.damaged)
        return cls(stats.highest_key, stats.last_change, stats.last_change)

    def has_loaded(self, load_time: str) -> bool:
        """Return whether a load at or after ``load_time`` has completed."""
        return self.last_load is not None and load_time <= self.last_load

    def require_later(self, load_time: str) -> None:
        """Raise ``StaleLoad`` unless ``load_time`` is after the last change and the last load."""
        watermark = max(filter(None, [self.last_change, self.last_load]), default="")
        if load_time <= watermark:
            raise StaleLoad(
                f"a load at {load_time} cannot change a history that has reached {watermark}"
            )


def figures(spec: DimensionSpec) -> dict[str, Column]:
    """Return aggregates for ``highest_key``, ``last_change`` and the ``damaged`` version count."""
    return {
        "highest_key": highest_key(spec),
        "last_change": max_boundary_time(spec).cast("string"),
        "damaged": F.count_if(any_null([*spec.keys, *spec.metadata])),
    }


def raise_if_corrupt(corrupt_count: int) -> None:
    """Raise ``DamagedHistory`` if the number of corrupt versions is nonzero."""
    if corrupt_count:
        raise DamagedHistory(
            f"{corrupt_count} versions have a null key, surrogate key, time or flag"
        )
