"""Fact table operators: point-in-time lookups, as-was/as-is reports, placeholders and rekeying."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dimhistory.functions.columns import (
    any_null,
    column,
    columns,
    pack_struct,
    alias_columns,
)
from dimhistory.functions.times import TimeLike, moment_text
from dimhistory.operators.changes import (
    ACTION,
    BEFORE,
    DELETE,
    INSERT,
    UPDATE,
    select_compared_columns,
    detect_changes,
    filter_by_action,
)
from dimhistory.operators.intervals import resolve_overlaps
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    last_non_null,
    overall,
    lag_value,
)
from dimhistory.operators.skew import join_lookup, can_broadcast
from dimhistory.operators.versions import highest_key, has_nonempty_interval, mark_open
from dimhistory.runtime import (
    partitioned_checkpoint,
    get_shuffle_partitions,
    materialize_with_weight,
)
from dimhistory.spec import DimensionSpec, FactSpec

VERSION = "__version"
CURRENT = "__current"
STATUS = "__status"
FACTS = "__facts"


@dataclass(frozen=True)
class VersionLookup:
    """A point-in-time lookup into a history, built once and reusable across fact tables.

    A range join compares every fact of a key with every version of that key. This as-of join
    instead sorts facts and version starts into one sequence per key and gives each fact the last
    preceding version, which takes one shuffle and linear work even for a hot key. The spans stay
    partitioned by key, so only the facts are shuffled, unless the history has a hot key.
    """

    spans: DataFrame
    spec: DimensionSpec

    @classmethod
    def of(
        cls, history: DataFrame, spec: DimensionSpec, attributes: Sequence[str]
    ) -> VersionLookup:
        """Build a lookup that enriches facts with the surrogate key and the given ``attributes``."""
        projected = history.select(columns([*spec.keys, *attributes, *spec.metadata]))
        return cls(resolve_overlaps(projected, spec, keep=partitioned_checkpoint), spec)

    def during(self, min_time: str | None, max_time: str | None) -> VersionLookup:
        """Prune the lookup to a time range. Facts within it still get the same ``VERSION``."""
        start = column(self.spec.valid_from)
        end = column(self.spec.valid_to)
        return VersionLookup(
            self.spans.where((start <= max_time) & (end > min_time)), self.spec
        )

    def for_keys_of(
        self, facts: DataFrame, fact_spec: FactSpec, weight: int
    ) -> VersionLookup:
        """Prune the lookup to the keys in ``facts`` if their size, ``weight``, allows a broadcast."""
        if not can_broadcast(facts, weight):
            return self
        keys = F.broadcast(facts.select(alias_columns(fact_spec.keys, self.spec.keys)))
        return VersionLookup(
            self.spans.join(keys, list(self.spec.keys), "semi"), self.spec
        )

    def attach(self, facts: DataFrame, fact_spec: FactSpec) -> DataFrame:
        """Deduplicate facts and add each one's as-of ``VERSION`` and its key's ``CURRENT`` version.

        ``STATUS`` is ``MATCHED``, ``INCOMPLETE`` (null key or time), ``UNKNOWN_ID`` (key not in
        the lookup) or ``NO_VERSION`` (no version valid at the fact's time).
        """
        spec = self.spec
        keys = self._sequence_keys
        span = column("__span")
        order_by = ["__time", "__is_fact", "__span_id", "__fact_id"]
        rows = self._sequence(facts, fact_spec)
        partitioned_rows = None
        fields = {name: column("__fact", name) for name in facts.columns}
        if _get_column_types(facts, fact_spec.keys) == _get_column_types(
            self.spans, spec.keys
        ):
            partitioned_rows = self._sequence_by_key(facts, fact_spec)
            # With a second copy of the key, Spark would not treat the union as partitioned by it.
            fields |= dict(
                zip(fact_spec.keys, alias_columns(keys, fact_spec.keys), strict=True)
            )
        window = SkewAwareWindow.balanced(
            rows, keys, order_by, may_fold_copies=True, partitioned=partitioned_rows
        )
        sequence = window.scan(
            {
                "__prior": lag_value(pack_struct(["__fact_id"])),
                VERSION: last_non_null(F.when(column("__lasting"), span)),
                CURRENT: overall(F.max, F.when(column("__open"), span)),
                "__only_facts": overall(F.min, column("__is_fact")),
            }
        )
        is_version_valid = column("__time") < column(VERSION, spec.valid_to)
        status = (
            F.when(any_null([*keys, "__time"]), "INCOMPLETE")
            .when(column("__only_facts"), "UNKNOWN_ID")
            .when(is_version_valid, "MATCHED")
            .otherwise("NO_VERSION")
        )
        # Duplicate facts are adjacent after sorting, so deduplication needs no extra shuffle.
        return sequence.frame.where(
            "__is_fact AND NOT __fact_id <=> __prior.__fact_id"
        ).select(
            *(fields[name] for name in facts.columns),
            F.when(is_version_valid, column(VERSION)).alias(VERSION),
            CURRENT,
            status.alias(STATUS),
        )

    @property
    def _sequence_keys(self) -> list[str]:
        """Key aliases. An unaliased key can lose partitioning in a union, e.g. after a null check."""
        return [f"__key_{index}" for index in range(len(self.spec.keys))]

    def _sequence_by_key(self, facts: DataFrame, fact_spec: FactSpec) -> DataFrame:
        """Co-partition spans and facts by key and union them, preserving that partitioning.

        Spark skips the shuffle for a side that is already partitioned this way.
        """
        num_partitions = get_shuffle_partitions(self.spans.sparkSession)
        spans = self.spans.repartition(num_partitions, *columns(self.spec.keys))
        facts = facts.repartition(num_partitions, *columns(fact_spec.keys))
        return VersionLookup(spans, self.spec)._sequence(facts, fact_spec)

    def _sequence(self, facts: DataFrame, fact_spec: FactSpec) -> DataFrame:
        spec = self.spec
        fields = [spec.surrogate_key, spec.valid_to, *spec.attributes(self.spans)]
        version_starts = self.spans.select(
            *alias_columns(spec.keys, self._sequence_keys),
            column(spec.valid_from).alias("__time"),
            F.lit(False).alias("__is_fact"),
            column(spec.surrogate_key).alias("__span_id"),
            column(spec.current_flag).alias("__open"),
            has_nonempty_interval(spec).alias("__lasting"),
            pack_struct(fields).alias("__span"),
        )
        fact_rows = facts.select(
            *alias_columns(fact_spec.keys, self._sequence_keys),
            spec.time_of(column(fact_spec.time)).alias("__time"),
            F.lit(True).alias("__is_fact"),
            column(fact_spec.fact_id).alias("__fact_id"),
            pack_struct(facts.columns).alias("__fact"),
        )
        return version_starts.unionByName(fact_rows, allowMissingColumns=True)


def _get_column_types(df: DataFrame, names: Sequence[str]) -> list[DataType]:
    return [field.dataType for field in df.select(columns(names)).schema]


def monthly_as_was_as_is(
    facts: DataFrame,
    fact_spec: FactSpec,
    measure: str,
    history: DataFrame,
    spec: DimensionSpec,
    by: str,
) -> DataFrame:
    """Sum ``measure`` per month and historical (``as_was``) or current (``as_is``) ``by`` value."""
    valid_facts = facts.select(
        columns([fact_spec.fact_id, *fact_spec.keys, fact_spec.time, measure])
    )
    valid_facts = valid_facts.where(~any_null([fact_spec.time, measure]))
    attribute_values = F.array(
        F.struct(column(VERSION, by), F.lit(True).alias("__then")),
        F.struct(column(CURRENT, by), F.lit(False).alias("__then")),
    )
    is_historical = column("__then")
    amount = column(measure)
    return (
        VersionLookup.of(history, spec, [by])
        .attach(valid_facts, fact_spec)
        .select(
            F.trunc(column(fact_spec.time), "month").alias("month"),
            amount,
            F.inline(attribute_values),
        )
        .groupBy("month", column(by))
        .agg(
            F.sum(F.when(is_historical, amount).otherwise(0)).alias("as_was"),
            F.sum(F.when(is_historical, 0).otherwise(amount)).alias("as_is"),
        )
    )


def build_placeholder_versions(
    facts: DataFrame,
    fact_spec: FactSpec,
    history: DataFrame,
    spec: DimensionSpec,
    default_start: TimeLike,
    key_offset: int,
) -> DataFrame:
    """Build an open version with null attributes for each key that has facts but no history.

    Each inferred member starts at its earliest fact, or at ``default_start`` if no fact has a time.
    Surrogate keys start after ``key_offset``; ``FACTS`` counts the key's distinct facts.
    """
    keyed_facts = facts.where(~any_null(fact_spec.keys)).select(
        *alias_columns(fact_spec.keys, spec.keys),
        *alias_columns([fact_spec.fact_id, fact_spec.time], ["__fact_id", "__time"]),
    )
    keys = columns(spec.keys)
    existing_keys = history.select(keys).distinct()
    unmatched_keys, weight = materialize_with_weight(
        keyed_facts.groupBy(keys)
        .agg(F.min("__time").alias("__earliest"))
        .join(existing_keys, list(spec.keys), "anti")
    )
    inferred_members = (
        join_lookup(
            keyed_facts,
            unmatched_keys,
            spec.keys,
            "inner",
            ["__fact_id"],
            weight=weight,
        )
        .groupBy(*keys, "__earliest")
        .agg(F.count_distinct("__fact_id").alias(FACTS))
    )
    numbered = add_row_numbers(
        inferred_members, spec.keys, spec.surrogate_key, key_offset
    )
    start = F.coalesce(spec.time_of(column("__earliest")), spec.at(default_start))
    null_attributes = {
        n: F.lit(None).cast(history.schema[n].dataType)
        for n in spec.attributes(history)
    }
    open_versions = mark_open(numbered, spec, start).withColumns(null_attributes)
    return open_versions.select(*columns(history.columns), FACTS)


def find_facts_to_rekey(
    facts: DataFrame,
    fact_spec: FactSpec,
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    load_time: TimeLike,
) -> DataFrame:
    """Find facts at or after ``load_time`` whose version would change if ``snapshot`` were merged.

    Each row has its key's ``ACTION``, the ``old_key`` that the fact references and the ``new_key``
    that the merge would assign. Either surrogate key may be null.
    """
    changes = detect_changes(select_compared_columns(history, spec), snapshot, spec)
    changes = filter_by_action(changes, INSERT, UPDATE, DELETE).select(
        *alias_columns(spec.keys, fact_spec.keys),
        ACTION,
        column(BEFORE, spec.surrogate_key).alias("old_key"),
        (column(ACTION) == DELETE).alias("__gone"),
    )
    max_key = history.agg(highest_key(spec)).first()[0]
    key_mapping = add_row_numbers(
        changes, ["__gone", ACTION, *fact_spec.keys], "new_key", max_key
    )
    key_mapping = key_mapping.withColumn(
        "new_key", F.when(~column("__gone"), column("new_key"))
    ).drop("__gone")
    cutoff = F.lit(moment_text(load_time)).cast(facts.schema[fact_spec.time].dataType)
    recent_facts = facts.where(column(fact_spec.time) >= cutoff).select(
        columns([fact_spec.fact_id, *fact_spec.keys])
    )
    return join_lookup(
        recent_facts.distinct(),
        key_mapping,
        fact_spec.keys,
        "inner",
        [fact_spec.fact_id],
        like=recent_facts,
    )
