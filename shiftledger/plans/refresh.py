"""Refresh derived tables incrementally, so that cost scales with the changed data rather than the table size.

A derived table records the last processed load of each source in its metadata. A refresh reads all later loads, so
it does not matter how many are pending or where an earlier job stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS
from shiftledger.functions.columns import quoted, row_hash
from shiftledger.functions.dates import current_fiscal_start
from shiftledger.operators.changes import find_mismatched_days, diff_rows
from shiftledger.operators.joins import hash_keys, build_key_filter
from shiftledger.session import materialize, run_concurrently
from shiftledger.sources.table import Days, History, Table, build_day_filter

log = logging.getLogger(__name__)

ChangeCallback = Callable[[DataFrame, DataFrame], object]

CALENDAR_KEY = "fiscal_year_start"
_LOOKUP_CHECKSUM_KEY = "lookup_checksum"


def build_lineage_metadata(
    sources: Iterable[History], lookup: DataFrame | None = None
) -> dict:
    """Return each source's latest load, plus the current fiscal year start and lookup checksum where applicable."""
    lineage = {source.name: source.last_load for source in sources}
    if AUDITS.table in lineage:
        lineage[CALENDAR_KEY] = list(current_fiscal_start())
    if lookup is None:
        return lineage
    checksum = lookup.agg(
        F.sum(row_hash(lookup.columns).cast("decimal(28,0)"))
    ).first()[0]
    return lineage | {_LOOKUP_CHECKSUM_KEY: int(checksum or 0)}


@dataclass(frozen=True)
class DerivedTable:
    """A table whose rows for each key depend only on the source rows with that key.

    Attributes:
        keys: The key columns of ``target``, including its date partition column.
        sources: Maps each source to its corresponding key columns.
        build: Computes target rows from some or all rows of each source.
        lookup: An additional table that ``build`` reads. A change to it can affect any target row.
        by_day: Whether ``build`` output is range-partitioned by day and can be written without another shuffle.
    """

    target: Table
    keys: Sequence[str]
    sources: Mapping[History, Sequence[str]]
    build: Callable[..., DataFrame]
    lookup: DataFrame | None = None
    by_day: bool = False

    def all_rows(self) -> DataFrame:
        """Compute the table's expected contents from a full read of every source."""
        return self.build(*(source.read() for source in self.sources))

    def only_grown(self) -> bool:
        """Return whether the table has been built and no source has been replaced since."""
        stored_lineage = self.target.notes
        return all(
            stored_lineage.get(source.name) in source.loads() for source in self.sources
        )

    def catch_up(self, on_change: ChangeCallback | None = None) -> bool:
        """Recompute the keys affected by new loads and rewrite the changed days. Return False if already up to date.

        ``on_change`` is called with the old and new rows for those keys before the write. The table is fully
        rebuilt if it has never been built, or if a source, the lookup or the calendar has been replaced since.
        """
        previous = self.target.notes
        current = build_lineage_metadata(self.sources, self.lookup)
        if previous == current:
            return False
        if self.only_grown() and all(
            previous.get(key) == current.get(key)
            for key in (_LOOKUP_CHECKSUM_KEY, CALENDAR_KEY)
        ):
            self._rebuild_touched(previous, current, on_change)
        else:
            rebuilt_df = self.all_rows()
            if on_change:
                rebuilt_df = materialize(rebuilt_df)
                on_change(self.target.read(), rebuilt_df)
            self.target.replace(rebuilt_df, current, gather=not self.by_day)
            log.info("Rebuilt %s in full", self.target.name)
        return True

    def _rebuild_touched(
        self,
        previous: Mapping[str, int],
        current: Mapping[str, int],
        on_change: ChangeCallback | None,
    ) -> None:
        def read_affected_keys(source: History) -> DataFrame:
            df = source.since(previous[source.name])
            return df.select(
                source.layout.column, hash_keys(df, self.sources[source])
            ).toDF("day", "code")

        keys_df = materialize(
            reduce(DataFrame.union, map(read_affected_keys, self.sources)).distinct()
        )
        keys_per_day = dict(keys_df.groupBy("day").count().collect())
        days = keys_per_day.keys()
        key_filter = build_key_filter(
            keys_df.select("code"), sum(keys_per_day.values())
        )

        rebuilt_df = self.build(
            *(
                key_filter.keep(source.read(days), keys)
                for source, keys in self.sources.items()
            )
        )
        stored_df = key_filter.keep(self.target.read(days), self.keys)
        old_df, new_df = run_concurrently(
            self.target.spark, materialize, [stored_df, rebuilt_df]
        )
        if on_change:
            on_change(old_df, new_df)

        layout = self.target.layout
        changed_days = _find_changed_days(old_df, new_df, layout.column, days)
        partitions = layout.folders_of(changed_days)
        updates_df = new_df.filter(
            build_day_filter(
                layout.column,
                [day for day in days if layout.folders_of([day]) <= partitions],
            )
        )

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            """Replace the recomputed rows. Other days in a partition are preserved even if ``key_filter`` matches."""
            was_rebuilt = build_day_filter(layout.column, days).eqNullSafe(True)
            unaffected_df = existing_df.filter(~was_rebuilt).union(
                key_filter.drop(existing_df.filter(was_rebuilt), self.keys)
            )
            return unaffected_df.unionByName(updates_df, allowMissingColumns=True)

        self.target.rewrite_days(
            changed_days, merge_updates, current, gather=not self.by_day
        )
        log.info(
            "Rewrote %d of the %d days of %s that loads had touched",
            len(changed_days),
            len(days),
            self.target.name,
        )


def _find_changed_days(
    old_df: DataFrame, new_df: DataFrame, day_col: str, days: Days
) -> list[date | None]:
    """Return the ``days`` whose rows differ. Only days with equal checksums need a shuffle and row-level diff."""
    old_df = old_df.to(new_df.schema.toNullable())
    mismatched_days = [
        row.work_date for row in find_mismatched_days(old_df, new_df, day_col).collect()
    ]
    days_to_diff = set(days).difference(mismatched_days)
    if not days_to_diff:
        return mismatched_days
    changes_df = diff_rows(
        *(df.filter(build_day_filter(day_col, days_to_diff)) for df in (old_df, new_df))
    )
    return mismatched_days + [
        day for (day,) in changes_df.select(quoted(day_col)).distinct().collect()
    ]
