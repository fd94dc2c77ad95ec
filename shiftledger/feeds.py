"""Feed definitions for the two export types. All differences between audits and clockings are declared here."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger import schemas
from shiftledger.functions.dates import fiscal_columns, parse_action_day
from shiftledger.functions.text import (
    coerce_id,
    normalize_punches,
    split_subject,
    strip_mojibake,
)
from shiftledger.operators import Transform
from shiftledger.operators.consolidate import merge_audit_groups, merge_clock_days


class CellParseCheck(NamedTuple):
    """A cell that is loaded as null when ``read`` fails to parse it, and the reason code to report."""

    reason: str
    cell: str
    read: Callable[[str], Column]


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for discovering, parsing, storing and merging one export type.

    Attributes:
        kind: Feed name used in ledgers and reports.
        keyword: Substring that a landed file's name must contain.
        header_space: Replacement for spaces when normalizing headers.
        headers: Mapping from each required normalized header to its column name.
        day: Work day column, used to partition the feed's tables.
        staff_id: Stored column that holds the staff id.
        typed: Transform that parses the raw string columns, except the work day.
        fragile_cells: Checks for the cells that ``typed`` sets to null if parsing fails.
        derive: Transform that adds the stored derived columns.
        table: Name of the history table in the store.
        history_schema: Schema of the history table.
        group: Grouping key of the merged table.
        merge: Transform that merges history rows into one row per group.
        merged_schema: Schema of the merged table.
    """

    kind: str
    keyword: str
    header_space: str
    headers: Mapping[str, str]
    day: str
    staff_id: str
    typed: Transform
    fragile_cells: tuple[CellParseCheck, ...]
    derive: Transform
    table: str
    history_schema: StructType
    group: tuple[str, ...]
    merge: Transform
    merged_schema: StructType

    @property
    def staff_day(self) -> tuple[str, str]:
        """The names of the stored staff id and work day columns."""
        return self.staff_id, self.day

    @property
    def export_schema(self) -> StructType:
        """The raw row schema: arrival sequence number, export id, and every cell as a string."""
        string_columns = dict.fromkeys(self.headers.values(), schemas.TEXT)
        return schemas.schema(
            seq=schemas.NUMBER, export_id=schemas.NUMBER, **string_columns
        )


def _parse_audits(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {"action_time": parse_action_day("action_time"), **split_subject("subject")}
    ).drop("subject")


def _parse_clockings(raw: DataFrame) -> DataFrame:
    punches = normalize_punches(strip_mojibake(F.col("clockings")))
    return raw.withColumns({"staff_no": coerce_id("staff_no"), "clockings": punches})


AUDITS = Feed(
    kind="audit",
    keyword="__audit__",
    header_space="",
    headers={
        "ItemDate": "item_date",
        "ActionTime": "action_time",
        "Actor": "actor",
        "Subject": "subject",
        "Action": "action_name",
        "From": "from_value",
        "To": "to_value",
    },
    day="item_date",
    staff_id="cascade_id",
    typed=_parse_audits,
    fragile_cells=(
        CellParseCheck("no_action_time", "action_time", parse_action_day),
        CellParseCheck(
            "no_staff_id",
            "subject",
            lambda subject: split_subject(subject)["cascade_id"],
        ),
    ),
    derive=lambda audits: audits.withColumns(fiscal_columns("item_date")),
    table="audits",
    history_schema=schemas.AUDIT_HISTORY_SCHEMA,
    group=schemas.AUDIT_GROUP_KEYS,
    merge=merge_audit_groups,
    merged_schema=schemas.AUDIT_GROUPS_SCHEMA,
)

CLOCKINGS = Feed(
    kind="clock",
    keyword="__clock__",
    header_space="_",
    headers={
        "Name": "staff_name",
        "Staff_No": "staff_no",
        "Organisation_Group": "organisation_group",
        "Payroll_Group": "payroll_group",
        "Date": "work_date",
        "Clockings": "clockings",
        "Comments": "comment_text",
    },
    day="work_date",
    staff_id="staff_no",
    typed=_parse_clockings,
    fragile_cells=(CellParseCheck("no_staff_id", "staff_no", coerce_id),),
    derive=lambda clockings: clockings,
    table="clockings",
    history_schema=schemas.CLOCK_HISTORY_SCHEMA,
    group=schemas.STAFF_DAY_KEYS,
    merge=merge_clock_days,
    merged_schema=schemas.CLOCK_DAYS_SCHEMA,
)

FEEDS = (AUDITS, CLOCKINGS)
