"""Schemas for all stored tables, and business constants shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The earliest work date to load, and the start of the fiscal year as (month, day).
CUTOFF = date(2024, 4, 5)
FISCAL_YEAR_START = (4, 6)

# The delimiter between merged values, and the placeholder for nulls in merged audits.
SEPARATOR = "\n"
NULL_SENTINEL = "null"

# The audit actions that modify a punch.
PUNCH_CHANGE_ACTIONS = ("Add", "Edit", "Delete")

TEXT = StringType()
NUMBER = LongType()
DAY = DateType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CLOCKING_FIELDS = {
    "staff_name": TEXT,
    "staff_no": NUMBER,
    "organisation_group": TEXT,
    "payroll_group": TEXT,
    "work_date": DAY,
    "clockings": TEXT,
    "comment_text": TEXT,
}
_ACTION_FIELDS = {
    "actor": TEXT,
    "action_name": TEXT,
    "from_value": TEXT,
    "to_value": TEXT,
    "financial_year": TEXT,
    "week_number": NUMBER,
}
_SUBJECT_FIELDS = {"subject_name": TEXT, "cascade_id": NUMBER}

# ``seq`` is the arrival order within a history table. It defines "first" and "last" but is not business data.
CLOCK_HISTORY_SCHEMA = schema(seq=NUMBER, **_CLOCKING_FIELDS)
AUDIT_HISTORY_SCHEMA = schema(
    seq=NUMBER, item_date=DAY, action_time=DAY, **_ACTION_FIELDS, **_SUBJECT_FIELDS
)
CLOCK_DAYS_SCHEMA = schema(**_CLOCKING_FIELDS)
AUDIT_GROUPS_SCHEMA = schema(
    item_date=DAY, action_time=TIME, **_ACTION_FIELDS, **_SUBJECT_FIELDS
)
REPORT_SCHEMA = schema(
    **_CLOCKING_FIELDS, action_time=TIME, **_ACTION_FIELDS, lm_path=TEXT
)

# Tables owned by external systems: the line-manager lookup and the file store.
MANAGER_PATHS_SCHEMA = schema(employee_id=TEXT, lm_path=TEXT)
LANDING_FILES_SCHEMA = schema(
    file_id=NUMBER,
    folder_name=TEXT,
    file_name=TEXT,
    trashed=BooleanType(),
    uploaded_at=TIME,
    file_bytes=BinaryType(),
)

STAFF_DAY_KEYS = ("staff_no", "work_date")
AUDIT_DAY_KEYS = ("cascade_id", "item_date")
AUDIT_GROUP_KEYS = ("item_date", "actor", "subject_name", "cascade_id")
FISCAL_WEEK_COLUMNS = ("financial_year", "week_number")
