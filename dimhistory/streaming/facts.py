"""Enrichment of a fact stream with point-in-time lookups against a dimension history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.columns import column, columns
from dimhistory.functions.times import format_time
from dimhistory.operators.facts import VERSION, VersionLookup
from dimhistory.runtime import checkpoint, observe_metrics, row_weight
from dimhistory.spec import FactSpec
from dimhistory.streaming.copies import deduplicate_stream
from dimhistory.streaming.runner import StreamRunConfig
from dimhistory.streaming.sinks import TotalsTable


@dataclass(frozen=True)
class DailyTotalsStream:
    """Maintains daily totals of ``measure`` by a dimension attribute as of each fact's event time.

    Each fact is counted once, no matter how late it or its duplicates arrive. Facts with a null
    event time are dropped, and those with no matching version are grouped under a null attribute.

    Attributes:
        totals: Sink keyed by ``date`` and ``by``, with ``facts``, ``unmatched`` and ``total``.
    """

    lookup: VersionLookup
    fact: FactSpec
    measure: str
    by: str
    totals: TotalsTable

    def start(self, facts: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        spec = self.fact
        valid_df = facts.where(column(spec.time).isNotNull())
        valid_df = valid_df.select(
            columns([spec.fact_id, *spec.keys, spec.time, self.measure])
        )
        return run_config.start(deduplicate_stream(valid_df), self.on_batch, "update")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = column(self.fact.time)
        min_time = format_time(F.min(event_time))
        max_time = format_time(F.max(event_time))
        weight = F.zeroifnull(
            F.sum(row_weight(batch_df.select(columns(self.fact.keys))))
        )
        batch_df, metrics = observe_metrics(
            batch_df, first=min_time, last=max_time, weight=weight
        )
        # The lookup reads its input more than once, and the stateful batch must run only once.
        batch_df = checkpoint(batch_df)
        lookup = self.lookup.during(metrics.get["first"], metrics.get["last"])
        enriched_df = lookup.for_keys_of(
            batch_df, self.fact, metrics.get["weight"]
        ).attach(batch_df, self.fact)
        event_date = event_time.cast("date").alias("date")
        subtotals = enriched_df.groupBy(
            event_date, column(VERSION, self.by).alias(self.by)
        ).agg(
            F.count("*").alias("facts"),
            F.count_if(column(VERSION).isNull()).alias("unmatched"),
            F.sum(F.coalesce(column(self.measure), F.lit(0))).alias("total"),
        )
        self.totals.add(subtotals, batch_id)
