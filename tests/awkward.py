"""Random input tables sampled from small value pools, so nulls, ties, duplicates, chains and cycles are common.

All names are synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import AUDIT_HEADERS, CLOCK_HEADERS, make_workbook, write_tables

NAMES = [
    None,
    "",
    " ",
    "null",
    "Ash Lee",
    "ASH  LEE ",
    "Ash Lea",
    "Bo Kim",
    "Éva Ő",
    "ÉVA Ő",
    "Cy 🦊",
    "Cy ～",
    "Di",
]
IDS = [None, 7, 7, 7, 12, 12, 30, 0, -4, 2**63 - 1]
GROUPS = [None, "", "Ops", "Ops", "Ops", "Ops", "Field"]
COMMENTS = [
    None,
    None,
    "",
    " ",
    "late",
    " LATE",
    "bus was late",
    'said "no"\nthen \\ left',
    "null",
]
ACTIONS = [
    None,
    "",
    "null",
    "edit",
    "Approve",
    "Approve",
    "Add",
    "Delete",
    "Absence",
    *["Edit"] * 7,
]
VALUES = [
    None,
    "",
    "null",
    "2400",
    "a\nb",
    "2350",
    "0010",
    "2000",
    *["0800", "0815", "1700"] * 3,
]
# Dates around a year end and the start of daylight saving time, plus a few outliers.
DAYS = [None, date(1969, 12, 31), date(2024, 4, 5), date(2068, 1, 1)]
DAYS += [
    date(2025, 3, 29) + timedelta(days) for days in (0, 0, 1, 1, 2, 3, 7, 7, 8, 8, 9)
]
PUNCHES = [
    None,
    "",
    " ",
    "----",
    "0800",
    "2200 0600",
    "0800 0800 0801",
    "2359 0000 2400 0030",
    "0815  1700 805",
]
PUNCHES += [
    "0800 1200 1230 1700",
    "0600 1000 1010 1500",
    "0900 0800 0700 0600",
    "0800\n1700",
    *["0800 1700"] * 6,
]

DAY_TEXTS = [
    None,
    "",
    "Total",
    "Thu 04/04/24",
    "Fri 05/04/24",
    "1/1/69",
    "1/1/68",
    "٣/٤/٢٥",
]
DAY_TEXTS += [
    "Sat 29/03/25",
    "29/3/25",
    "Sun 30/03/25",
    "Sat 5/4/25",
    "Sun 06/04/25",
    "12/05/25",
] * 3
MALFORMED_DAYS = ["31/02/25", "06/05/2025", "12/05/25 ", "0/1/25"]
ID_TEXTS = [
    None,
    "",
    "temp",
    "7.5",
    "9223372036854775808",
    "7",
    "007",
    " 12 ",
    "12.0",
    "3e1",
    "-4",
    "120e-1",
]
PUNCH_TEXTS = [
    None,
    "",
    "Â\xa0",
    "08:00",
    "08:00 17:00",
    "08:00Â\xa017:00",
    "\t22:00\n06:00 ",
    "08:00 : 17:00",
    "x",
]
TIME_TEXTS = [
    None,
    "unknown",
    "31 Feb 2025, 10:00:00",
    "1 Apr 2025, 24:00:00",
    "29 Mar 2025, 23:50:00",
]
TIME_TEXTS += [
    "30 MAR 2025, 0:20:00",
    "30 Mar 2025, 00:50:01",
    "30 Mar 2025, 01:15:00",
    "5 Apr 2025, 9:5:7",
] * 2
SUBJECTS = [
    None,
    "System",
    "Di[30]",
    "A [1] [12]",
    " [7]",
    f"Di [{2**64}]",
    *["Ash Lee [007]", "Bo Kim [12]"] * 4,
]
EMPLOYEES = [None, "", "7", "7", "012", " 30", "-4", "1", "2", "3", "5", "6"]
PATHS = [None, "", "9", "9/1", "9/1/2", "1/3", "3/5", "5/6", "2//7", "9/"]

_HISTORY_CELLS = {
    "clock_history": {
        "staff_name": NAMES,
        "staff_no": IDS,
        "organisation_group": GROUPS,
        "payroll_group": GROUPS,
    }
    | {
        "work_date": DAYS,
        "clockings": PUNCHES,
        "comment_text": COMMENTS,
        "row_num": [None, 1],
    },
    "audit_history": {
        "item_date": DAYS,
        "action_time": DAYS,
        "actor": NAMES,
        "action_name": ACTIONS,
    }
    | {
        "from_value": VALUES,
        "to_value": VALUES,
        "subject_name": NAMES,
        "cascade_id": IDS,
    },
}
_EXPORT_CELLS = {
    "clock": {
        "staff_name": NAMES,
        "staff_no": ID_TEXTS,
        "organisation_group": GROUPS,
        "payroll_group": GROUPS,
    }
    | {"work_date": DAY_TEXTS, "clockings": PUNCH_TEXTS, "comment_text": COMMENTS},
    "audit": {
        "item_date": DAY_TEXTS,
        "action_time": TIME_TEXTS,
        "actor": NAMES,
        "subject": SUBJECTS,
    }
    | {"action_name": ACTIONS, "from_value": VALUES, "to_value": VALUES},
}


def write_edge_case_tables(folder: Path, seed: int, num_rows: int = 600) -> str:
    """Write all input tables to ``folder``. The landing workbooks contain the rows of the two export tables."""
    rng = random.Random(seed)

    def sample_rows(pools: dict[str, list], count: int) -> list[dict]:
        """Generate rows, starting with the default row. About half copy an earlier row with at most one change."""
        rows = [{}]
        for _ in range(count - 1):
            changed_columns = (
                pools
                if rng.random() < 0.5
                else rng.sample(list(pools), rng.randrange(2))
            )
            rows.append(
                rng.choice(rows)
                | {name: rng.choice(pools[name]) for name in changed_columns}
            )
        return [
            row | {"seq": seq}
            for row, seq in zip(rows, rng.sample(range(-count, 9 * count), count))
        ]

    tables = {
        name: sample_rows(pools, num_rows) for name, pools in _HISTORY_CELLS.items()
    }
    tables["manager_paths"] = sample_rows(
        {"employee_id": EMPLOYEES, "lm_path": PATHS}, 24
    )
    files = [
        {"file_name": "__audit__ and __clock__.txt", "file_bytes": b"no workbook"},
        {"trashed": True},
    ]
    for kind, headers, date_column in (
        ("audit", AUDIT_HEADERS, "item_date"),
        ("clock", CLOCK_HEADERS, "work_date"),
    ):
        export = [
            row | {"export_id": rng.randrange(4)}
            for row in sample_rows(_EXPORT_CELLS[kind], num_rows // 2)
        ]
        for row, malformed_date in zip(export[1:], MALFORMED_DAYS):
            row |= {"export_id": 1, date_column: malformed_date}
        tables[f"{kind}_export"] = export
        for export_id in range(4):
            sheet = [
                [row.get(name) for name in _EXPORT_CELLS[kind]]
                for row in export
                if row["export_id"] == export_id
            ]
            uploaded_at = datetime(2025, 5, rng.randrange(1, 9))
            name = f"__{kind}__{export_id // 2}.xlsx"
            files.append(
                {
                    "file_name": name,
                    "uploaded_at": uploaded_at,
                    "file_bytes": make_workbook(headers, *sheet),
                }
            )
    return write_tables(folder, **tables, landing_files=files)
