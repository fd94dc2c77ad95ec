"""Merge the stored versions of a staff day, or of an audited action, into one row.

Both merges shuffle once, by staff day, and their output is joined or written without repartitioning. Shared badges
and automated actors make some staff days heavily skewed. Those are first pre-aggregated across the cluster to the
values that appear in the merged row, so that a task holds little more than the row it has to write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import (
    age_sort_key,
    concat_all,
    concat_changes,
    concat_distinct,
    first_named_attributes,
    collect_sorted,
    recency_sort_key,
)
from shiftledger.functions.columns import quoted
from shiftledger.functions.dates import at_midnight, fiscal_columns, parse_action_time
from shiftledger.functions.text import as_text, coerce_id, has_text
from shiftledger.operators.dedup import distinct_rows, keep_latest, value_columns
from shiftledger.operators.shuffles import DayRangePartitioner, get_partition_columns
from shiftledger.operators.skew import merge_by_key
from shiftledger.schemas import (
    AUDIT_GROUP_KEYS,
    AUDIT_GROUPS_SCHEMA,
    AUDIT_DAY_KEYS,
    CLOCK_DAYS_SCHEMA,
    CLOCK_HISTORY_SCHEMA,
    FISCAL_WEEK_COLUMNS,
    NULL_SENTINEL,
    STAFF_DAY_KEYS,
)

# Audit columns whose values are concatenated. Every other column comes from the group's latest row.
CHANGE_COLUMNS = ("action_name", "from_value", "to_value")
# Row number from the source export. It orders the merged rows, but is neither a key nor merged.
SOURCE_ID = "ID"

_STAFF_COLUMNS = ("staff_name", "organisation_group", "payroll_group")
# Skewed days are concatenated in two stages, with one partial string per bucket of this many ``seq`` values.
_SEQ_BUCKET_SIZE = 2**20


def merge_clock_days(
    history: DataFrame,
    is_crowd: bool | None = None,
    slices: DayRangePartitioner | None = None,
) -> DataFrame:
    """Merge the history into one row per staff member and day, treating null as a regular key value.

    Duplicate rows count once. Name and groups come from the first row with a name, or else the last row. Distinct
    punch lists and all comments are concatenated in arrival order. Columns outside the schema are dropped.
    """
    versions = history.select(*CLOCK_HISTORY_SCHEMA.names)
    return merge_by_key(
        versions,
        STAFF_DAY_KEYS,
        _merge_versions,
        _merge_skewed_groups,
        is_crowd,
        "work_date",
        slices,
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    days_df = (
        distinct_rows(versions)
        .groupBy(*STAFF_DAY_KEYS, *get_partition_columns(versions))
        .agg(
            first_named_attributes(
                F.struct(*_STAFF_COLUMNS), F.col("staff_name"), F.col("seq")
            ).alias("person"),
            collect_sorted("seq", "clockings", "comment_text").alias("versions"),
        )
    )
    return days_df.select(
        "person.staff_name",
        "staff_no",
        "person.organisation_group",
        "person.payroll_group",
        "work_date",
        concat_distinct("versions.clockings").alias("clockings"),
        concat_all("versions.comment_text").alias("comment_text"),
        *get_partition_columns(versions),
    )


def _merge_skewed_groups(versions: DataFrame) -> DataFrame:
    """Deduplicate values across the cluster, concatenate them per ``seq`` bucket, then concatenate the buckets."""
    seq = F.col("seq")
    has_name = has_text("staff_name")
    null = F.lit(None)
    ranked_staff = F.struct(
        ~has_name, F.when(has_name, seq).otherwise(F.bitwise_not(seq)), *_STAFF_COLUMNS
    ).alias("person")
    min_aggs = F.min("seq").alias("seq"), F.min("person").alias("person")

    def build_entry(punches: Column, comment: Column, occurrence_id: Column) -> Column:
        return F.struct(
            punches.alias("clockings"),
            comment.alias("comment_text"),
            occurrence_id.alias("repeat"),
        )

    def concat_entries(df: DataFrame, *bucket_keys: Column) -> DataFrame:
        sorted_entries = collect_sorted("seq", "clockings", "comment_text").alias(
            "lines"
        )
        concat_exprs = {
            name: concat_all(f"lines.{name}") for name in ("clockings", "comment_text")
        }
        return (
            df.groupBy(*STAFF_DAY_KEYS, *bucket_keys)
            .agg(*min_aggs, sorted_entries)
            .withColumns(concat_exprs)
        )

    punch_entry = build_entry(F.col("clockings"), null, null)
    comment_entry = build_entry(
        null, F.col("comment_text"), F.when(has_text("comment_text"), seq)
    )
    entries_df = (
        distinct_rows(versions)
        .select(
            *STAFF_DAY_KEYS,
            "seq",
            ranked_staff,
            F.inline(F.array(punch_entry, comment_entry)),
        )
        .groupBy(*STAFF_DAY_KEYS, "clockings", "comment_text", "repeat")
        .agg(*min_aggs)
    )
    days_df = concat_entries(
        concat_entries(entries_df, F.expr(f"seq div {_SEQ_BUCKET_SIZE}"))
    )
    return days_df.select("*", "person.*").select(*CLOCK_DAYS_SCHEMA.names)


def merge_audit_groups(
    history: DataFrame,
    is_crowd: bool | None = None,
    slices: DayRangePartitioner | None = None,
) -> DataFrame:
    """Merge the history into one row per work date, actor and subject, listing the changes newest first.

    Rows without a work date or staff id are dropped. Columns outside the schema pass through.
    """
    merged_df = merge_by_available_keys(
        history.drop("row_num", *FISCAL_WEEK_COLUMNS), is_crowd, slices
    ).drop("first_seq")
    extra_columns = [
        quoted(name)
        for name in merged_df.columns
        if name not in AUDIT_GROUPS_SCHEMA.names
    ]
    return merged_df.withColumns(fiscal_columns("item_date")).select(
        *AUDIT_GROUPS_SCHEMA.names, *extra_columns
    )


def get_latest_actions(audits_df: DataFrame) -> DataFrame:
    """Return the latest record of each action, or the first if the table has no ``action_time``."""
    if "action_time" not in audits_df.columns:
        return distinct_rows(audits_df)
    return keep_latest(parse_action_times(audits_df)).drop("superseded")


def parse_action_times(audits_df: DataFrame) -> DataFrame:
    """Parse a non-date ``action_time`` as a timestamp. Unparseable values become null and count as oldest."""
    if dict(audits_df.dtypes).get("action_time", "date") in ("date", "timestamp_ntz"):
        return audits_df
    text = F.col("action_time").cast("string")
    return audits_df.withColumn(
        "action_time",
        F.coalesce(text.try_cast("timestamp_ntz"), parse_action_time(text)),
    )


def get_available_keys(audits_df: DataFrame) -> list[str]:
    """Return the standard group keys in the table or, if it has none, all value columns except ``action_name``."""
    standard_keys = [name for name in AUDIT_GROUP_KEYS if name in audits_df.columns]
    return standard_keys or [
        name for name in value_columns(audits_df) if name != "action_name"
    ]


def fill_null_strings(df: DataFrame, sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Replace nulls in string columns with ``sentinel``. Dates and numbers stay null."""
    return df.fillna(sentinel)


def merge_by_available_keys(
    audits_df: DataFrame,
    is_crowd: bool | None = None,
    slices: DayRangePartitioner | None = None,
) -> DataFrame:
    """Merge an audit table with any subset of the standard columns; ``first_seq`` is each group's lowest ``seq``.

    Null strings are replaced with the sentinel and remain valid keys. Rows with any other null key are dropped.
    A table with no key columns is left unmerged. If the source numbers its rows in an ``ID`` column, ``first_seq``
    uses that number instead.
    """
    source_id = (
        coerce_id(as_text(F.col(SOURCE_ID)))
        if SOURCE_ID in audits_df.columns
        else F.lit(None)
    )
    sequenced_df = parse_action_times(audits_df).withColumn(
        "first_seq", F.coalesce(source_id, "seq")
    )
    df = fill_null_strings(sequenced_df.drop(SOURCE_ID))
    audits_df = audits_df.drop(SOURCE_ID)
    keys = get_available_keys(audits_df)
    columns = value_columns(audits_df)
    if keys:
        merger = _AuditGroupMerger(keys, columns)
        shuffle_keys = AUDIT_DAY_KEYS if set(AUDIT_DAY_KEYS) <= set(keys) else keys
        events_df = merger.loggings(df)
        df = merge_by_key(
            events_df,
            shuffle_keys,
            merger.merge,
            merger.merge_crowded,
            is_crowd,
            "item_date",
            slices,
        )
    return df.select(*map(quoted, columns), "first_seq", *get_partition_columns(df))


@dataclass(frozen=True)
class _AuditGroupMerger:
    """Merge an audit table with the given ``columns``, grouping by the subset in ``keys``."""

    keys: list[str]
    columns: list[str]

    def loggings(self, audits_df: DataFrame) -> DataFrame:
        """Drop rows with null keys and copy the change columns, because they may also be group keys."""
        copy_exprs = {
            alias: F.col(name).cast("string") for name, alias in self._lines.items()
        }
        events_df = audits_df.dropna(
            subset=[quoted(key) for key in self.keys]
        ).withColumns(copy_exprs)
        return events_df.drop(*(name for name in self._lines if name not in self.keys))

    def merge_crowded(self, events_df: DataFrame) -> DataFrame:
        """Merge skewed groups after pre-aggregating to the latest occurrence of each value in each change column."""
        exploded_df = events_df.withColumn(
            "_column", F.explode(F.lit(list(CHANGE_COLUMNS)))
        )
        values = [
            F.when(F.col("_column") == name, F.col(alias)).alias(alias)
            for name, alias in self._lines.items()
        ]
        latest_seq = F.min_by("seq", recency_sort_key(self._acted, F.col("seq"))).alias(
            "seq"
        )
        return self.merge(
            exploded_df.groupBy(*map(quoted, self.keys), *values).agg(
                latest_seq, *self._unlisted_cells()
            )
        )

    def merge(self, events_df: DataFrame) -> DataFrame:
        """Aggregate audit events into one row per group."""
        changes = collect_sorted(
            age_sort_key(self._acted), "seq", *self._lines.values()
        ).alias("_changes")
        keys = [*map(quoted, self.keys), *get_partition_columns(events_df)]
        groups_df = events_df.groupBy(*keys).agg(changes, *self._unlisted_cells())
        concat_exprs = {
            name: concat_changes(f"_changes.{alias}")
            for name, alias in self._lines.items()
        }
        return groups_df.withColumns(
            concat_exprs | {"action_time": at_midnight(self._acted)}
        )

    @property
    def _lines(self) -> dict[str, str]:
        return {name: f"_{name}" for name in CHANGE_COLUMNS if name in self.columns}

    @property
    def _acted(self) -> Column:
        return (
            F.col("action_time")
            if "action_time" in self.columns
            else F.lit(None).cast("date")
        )

    def _unlisted_cells(self) -> list[Column]:
        def get_latest_value(name: str) -> Column:
            if name == "action_time":
                return F.max(self._acted)
            return F.min_by(quoted(name), recency_sort_key(self._acted, F.col("seq")))

        other_columns = [
            name for name in self.columns if name not in (*self.keys, *CHANGE_COLUMNS)
        ]
        return [
            F.min("first_seq").alias("first_seq"),
            *(get_latest_value(name).alias(name) for name in other_columns),
        ]
