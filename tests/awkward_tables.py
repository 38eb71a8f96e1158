"""Small synthetic input tables covering the edge cases their schemas allow.

They include overlapping, empty and inverted intervals, out-of-order surrogate keys, unparseable
timestamps, IDs beyond 32 bits, ties, duplicates, cycles, and a hot key with a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

OPEN_END = "9999-12-31 23:59:59"
HEADER = "id,first_name,last_name,company,role"
HOT_KEY_ID = 7
IDS = [-(2**63), -3, 0, *range(1, 40), 2**40, 2**63 - 1]

# One name in two Unicode normalization forms, and two characters that sort differently in UTF-16.
UNICODE_NAMES = ["Zoë", "Zoe\u0308", "😀", "\uffee"]
NAMES = [None, "", " ", "Ana", "ana", " Ana", 'a"b', "a,b", "\\N", *UNICODE_NAMES]
MULTILINE_NAMES = ["two\nlines", "carriage\rreturn"]
COMPANIES = [
    None,
    "",
    "a",
    "ab",
    "Acme",
    "Acme",
    "Acme",
    "acme",
    "Birch",
    "Cedar",
    "Dune",
]
ROLES = [None, "", "c", "bc", "Clerk", "Clerk", "Chef"]
INVALID_TIMESTAMPS = [
    "",
    "2022-02-30 00:00:00",
    "2022-07-01",
    "31/12/2021 10:00",
    "2022-7-1 0:0:0",
]

# Timestamps queried by reports, adjacent boundary values, and one in a daylight saving gap.
TIMESTAMPS = sorted(
    {
        datetime(year, month, 1)
        for year in (2020, 2021, 2022, 2023)
        for month in (1, 5, 6, 7, 11)
    }
    | {
        datetime(2022, 7, 1, 0, 0, 1),
        datetime(2023, 5, 31, 23, 59, 59),
        datetime(2024, 1, 1),
    }
    | {datetime(2023, 3, 12, 2, 30)}
)
DATES = [date(2024, month, 1) for month in (2, 3, 4, 5)]

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_EMPLOYEE_FIELDS = {
    "id": _LONG,
    "first_name": _TEXT,
    "last_name": _TEXT,
    "company": _TEXT,
    "role": _TEXT,
}
_VALIDITY_FIELDS = {"effective_date": _TEXT, "expiration_date": _TEXT}

SCHEMAS = {
    "employees": _EMPLOYEE_FIELDS,
    "employee_history": {
        "sk_id": _LONG,
        **_EMPLOYEE_FIELDS,
        **_VALIDITY_FIELDS,
        "flag": pa.bool_(),
    },
    "employee_snapshots": {"snapshot_date": pa.date32(), **_EMPLOYEE_FIELDS},
    "snapshot_deliveries": {
        "delivery_id": _LONG,
        "snapshot_date": pa.date32(),
        "received_at": _TIME,
    },
    "employee_csv_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "delivery": _TEXT,
        "line": _TEXT,
    },
    "employee_changes": {
        "change_id": _LONG,
        "op": _TEXT,
        **_EMPLOYEE_FIELDS,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "timesheets": {
        "entry_id": _LONG,
        "employee_id": _LONG,
        "worked_at": _TIME,
        "minutes_worked": pa.int32(),
        "submitted_at": _TIME,
        "note": _TEXT,
    },
    "legacy_history": {
        **_EMPLOYEE_FIELDS,
        "sk_customer_id": _LONG,
        **_VALIDITY_FIELDS,
        "current_flag": pa.bool_(),
    },
    "assignment_snapshots": {
        "snapshot_date": pa.date32(),
        "employee_id": _LONG,
        "project_code": _TEXT,
        "approved_at": _TIME,
        "hourly_rate": pa.decimal128(9, 2),
        "fte": pa.float64(),
        "skills": pa.list_(_TEXT),
        "site": pa.struct({"town": _TEXT, "floor": pa.int32()}),
        "action": _TEXT,
        "rate_history": _TEXT,
    },
    "id_merges": {
        "merge_id": _LONG,
        "old_id": _LONG,
        "new_id": _LONG,
        "merged_at": _TIME,
    },
    "company_history": {
        "company_sk": _LONG,
        "company": _TEXT,
        "parent_company": _TEXT,
        "sector": _TEXT,
        **_VALIDITY_FIELDS,
        "flag": pa.bool_(),
    },
    "customer": {
        "c_custkey": _LONG,
        "c_name": _TEXT,
        "c_nationkey": _LONG,
        "c_mktsegment": _TEXT,
    },
    "supplier": {"s_suppkey": _LONG, "s_name": _TEXT, "s_nationkey": _LONG},
    "part": {
        "p_partkey": _LONG,
        "p_name": _TEXT,
        "p_brand": _TEXT,
        "p_type": _TEXT,
        "p_retailprice": pa.float64(),
    },
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Tables are empty unless rows are provided."""
    for name, fields in SCHEMAS.items():
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _TableDataGenerator(seed)
    return write_tables(
        output_dir, **{name: getattr(generator, name)() for name in SCHEMAS}
    )


class _TableDataGenerator(random.Random):
    """Generates random test rows, with one method per table."""

    def employees(self):
        rows = [
            self._employee(key) for key in self.sample(IDS, self.randint(30, len(IDS)))
        ]
        conflicting_rows = [
            self._employee(self.choice([None, HOT_KEY_ID, self.choice(IDS)]))
            for _ in range(12)
        ]
        return self._with_copies(rows + conflicting_rows)

    def employee_history(self):
        rows = [(*self._employee(self._id()), *self._interval()) for _ in range(150)]
        for key in self.sample(IDS, 25):
            bounds = [*map(str, sorted(self.sample(TIMESTAMPS, 6))), OPEN_END][
                : self.randint(2, 7)
            ]
            intervals = zip(bounds, bounds[1:])
            rows += [
                (*self._employee(key), start, end, end == OPEN_END)
                for start, end in intervals
            ]
        surrogate_keys = self.sample(range(2**33, 2**33 + 5000), len(rows))
        return [(key, *row) for key, row in zip(surrogate_keys, rows)]

    def employee_snapshots(self):
        return [(day, *row) for day in DATES for row in self.employees()]

    def snapshot_deliveries(self):
        snapshot_dates = [*self.sample(DATES, 3), self.choice(DATES), date(2024, 3, 15)]
        return [
            (n, day, datetime(2024, 6, self.randint(1, 3)))
            for n, day in enumerate(snapshot_dates)
        ]

    def employee_csv_lines(self):
        headers = {
            "plain.csv": HEADER,
            "spaced é=%41/.csv": HEADER,
            "reordered.csv": "id,last_name,first_name,company,role",
            "drifted.csv": "ID,first_name,x,,x,role",
            "marked.csv": f"\ufeff{HEADER}",
            "blank.csv": "",
            "é" * 251 + ".csv": HEADER,
        }
        rows = [(name, 1, "initial", header) for name, header in headers.items()]
        rows += [
            (name, n, "initial", self._line()) for name in headers for n in range(2, 40)
        ]
        rows += [
            ("plain.csv", 99, "initial", '1,"a\r\nb",\x1bn,c,d\r'),
            ("plain.csv", 120, "initial", ""),
        ]
        rows += [
            ("bare.csv", 1, "initial", HEADER),
            ("beheaded.csv", 2, "initial", HEADER),
        ]
        rows += [
            ("beheaded.csv", 3, "initial", "1,a,b,c,d"),
            ("", 1, "update", "\ufeff1,a,b,c,d"),
        ]
        for delivery in ("update", "extra"):
            rows += [(delivery, n, delivery, self._line()) for n in range(1, 60)]
        return self.sample(rows, len(rows))

    def employee_changes(self):
        def make_change(change_id):
            operations = ["INSERT", "DELETE", *["UPDATE"] * 3]
            operation = self._rarely(
                self.choice([None, "update", "SYNC"]), self.choice(operations)
            )
            base_time = self.choice(
                [datetime(2024, 3, 1), datetime(2024, 3, 10, 2), *TIMESTAMPS[-2:]]
            )
            minutes = 5 * self.randint(-4, 9)
            microseconds = self.randint(0, 1)
            changed_at = base_time + timedelta(
                minutes=minutes, microseconds=microseconds
            )
            received_at = changed_at + timedelta(
                hours=self.choice([-1, 0, 1, 1, 2, 900, 4000])
            )
            employee = self._employee(self._rarely(None, self._id()))
            return (
                change_id,
                operation,
                *employee,
                self._rarely(None, changed_at),
                received_at,
            )

        return self._with_copies(
            [make_change(change_id) for change_id in self.sample(range(5000), 400)]
        )

    def timesheets(self):
        def make_entry(entry_id):
            worked_at = self.choice(TIMESTAMPS) + timedelta(
                microseconds=self.choice([-1, 0, 1, 10**11])
            )
            employee_id = self._rarely(self.choice([None, 901, 902, 2**41]), self._id())
            minutes = self.choice([None, -30, 60, 2**31 - 1])
            return (
                entry_id,
                employee_id,
                self._rarely(None, worked_at),
                minutes,
                self.choice(TIMESTAMPS),
                None,
            )

        undated_entry = (-1, 903, None, 5, TIMESTAMPS[0], "")
        return self._with_copies([undated_entry, *map(make_entry, range(400))])

    def legacy_history(self):
        rows = [
            (*row[1:6], self.randint(1, 400), *row[6:])
            for row in self.employee_history()
        ]
        return self._with_copies(
            [tuple(self._rarely(None, value) for value in row) for row in rows]
        )

    def assignment_snapshots(self):
        column_choices = [
            [None, TIMESTAMPS[0], TIMESTAMPS[0] + timedelta(microseconds=1)],
            [None, Decimal("1.00"), Decimal("1.01")],
            [None, float("nan"), 0.5],
            [None, [], [None], ["a", "b"], ["b", "a"]],
            [None, {"town": None, "floor": None}, {"town": "Elm", "floor": None}],
            NAMES,
            NAMES,
        ]
        rows = []
        for key in [
            (key, code) for key in IDS[:8] for code in ("a", "B", "😀", "\uffee", "")
        ]:
            values = [self.choice(options) for options in column_choices]
            for day in DATES:
                changed_index = self.randrange(len(column_choices))
                values[changed_index] = self.choice(column_choices[changed_index])
                if self.random() < 0.8:
                    rows.append((day, *key, *values))
        return rows

    def id_merges(self):
        chain = self.sample(range(1000, 1040), 40)
        edges = [
            (self.choice([None, *IDS]), self._rarely(None, self._id()))
            for _ in range(25)
        ]
        edges += [
            *zip(chain, chain[1:]),
            (chain[0], 5),
            (50, 51),
            (51, 52),
            (52, 50),
            (60, 60),
        ]
        return [
            (n, old_id, new_id, self.choice(TIMESTAMPS))
            for n, (old_id, new_id) in enumerate(edges)
        ]

    def company_history(self):
        companies = [name for name in COMPANIES if name is not None]
        rows = [
            (self.choice(companies), self.choice(COMPANIES), *self._interval())
            for _ in range(160)
        ]
        parents = {f"chain {n}": f"chain {n + 1}" for n in range(20)}
        parents |= {f"ring {n}": f"ring {(n + 1) % 7}" for n in range(7)}
        parents |= {
            "Birch": "chain 0",
            "Cedar": "tail",
            "tail": "ring 3",
            "Dune": "Dune",
        }
        rows += [
            (company, parent, str(TIMESTAMPS[0]), OPEN_END, True)
            for company, parent in parents.items()
        ]
        return [
            (n, *row[:2], self.choice(NAMES), *row[2:]) for n, row in enumerate(rows)
        ]

    def customer(self):
        return [
            (key, self.choice(NAMES), None, "retail") for key in self.sample(IDS, 20)
        ]

    def supplier(self):
        return [(key, self.choice(NAMES), 1) for key in self.sample(IDS, 20)]

    def part(self):
        return [
            (key, self.choice(NAMES), "", None, float("nan"))
            for key in self.sample(IDS, 20)
        ]

    def _rarely(self, rare_value, default):
        return rare_value if self.random() < 0.05 else default

    def _id(self):
        return HOT_KEY_ID if self.random() < 1 / 3 else self.choice(IDS)

    def _employee(self, key):
        """Generate an employee row, often seeded by its key so that not every row is a change."""
        rng = random.Random(key) if key is not None and self.random() < 0.5 else self
        tracked_values = rng.choice(COMPANIES), rng.choice(ROLES)
        tracked_values = self._rarely(
            self.choice([("a", "bc"), ("ab", "c")]), tracked_values
        )
        return (
            key,
            self.choice(NAMES + MULTILINE_NAMES),
            rng.choice(NAMES),
            *tracked_values,
        )

    def _interval(self):
        start, end = sorted(str(self.choice(TIMESTAMPS)) for _ in range(2))
        start, end = self._rarely(
            (end, start), (start, self.choice([end, end, OPEN_END]))
        )
        start, end = (
            self._rarely(self.choice(INVALID_TIMESTAMPS), bound)
            for bound in (start, end)
        )
        return start, end, self._rarely(end != OPEN_END, end == OPEN_END)

    def _with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [self.choice(rows)] * 12
        return self.sample(rows, len(rows))

    def _line(self):
        key = self.choice(IDS)
        edge_case_ids = [
            "",
            "12.0",
            "1e3",
            "٣",
            "+",
            "\t5",
            str(2**63),
            f" {key} ",
            f'" {key}"',
            "+007",
        ]
        fields = [
            "",
            '""',
            " a ",
            '"a,b"',
            '"a""b"',
            '""""',
            "a\\",
            "\\N",
            '"a\nb"',
            "é" * 6000,
        ]
        malformed_lines = [
            "",
            HEADER,
            "1,a,b,c",
            "1,a,b,c,d,",
            '1,"a,b,c,d',
            '1,a"b,c,d,e',
            '1,"a" ,b,c,d',
        ]
        id_field = self.choice([str(key), self.choice(edge_case_ids)])
        well_formed_line = ",".join([id_field, *self.choices([*fields, "a\0\r"], k=4)])
        return self.choice(malformed_lines) if self.random() < 0.2 else well_formed_line
