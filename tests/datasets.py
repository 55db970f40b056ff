"""Small test datasets. All names, salaries and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.plans.moments import MASS_DELETE_AT, MASS_UPDATE_AT
from rollbook.tables import INPUT_TABLES, STORED_TABLES

SPECS = {spec.name: spec for spec in (*STORED_TABLES, *INPUT_TABLES)}

SENT_AT = datetime(2025, 5, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(7,2)": pa.decimal128(7, 2),
}

VALID_NAMES = [
    "Ana",
    "ANA",
    "Ana ",
    "Lu D'Vorel",
    'a"b\\c,',
    "Ёж",
    "ёж",
    "みお",
    " ",
    "x" * 20,
]
INVALID_NAMES = ["", "x" * 21, "Александра1", "two\nlines " * 40]
INVALID_ACTIONS = ["insert", "DELETE ", "", "UPSERT"]
AMOUNTS = [
    "0",
    "1",
    "2",
    "40",
    "100",
    "-3",
    "-4",
    "0.5",
    "-0.25",
    "2.99",
    "9999999999999998",
]
AMOUNTS += ["9999999999999999", "9999999999999999.99", "1234.56", "10.10"]
PERCENTS = ["0", "100", "100.01", "-0.01", "12.5", "0.1", "10", "99999.99"]
EDGE_TIMES = [
    datetime(2024, 9, 3),
    datetime(2024, 11, 1),
    datetime(2025, 2, 8, 17, 8, 39, 726561),
    datetime(2025, 2, 8, 17, 8, 39, 726562),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 11, 53, 43, 473423),
    datetime(2025, 5, 1, 0, 0, 0, 1),
]


def write_file(path, name, rows):
    """Write tuples to a single Parquet file using the schema of table ``name``."""
    columns = SPECS[name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    """Write every table to ``folder``. Tables not given in ``rows`` are written empty."""
    assert set(rows) <= set(SPECS)
    for name in SPECS:
        write_file(Path(folder) / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def read_tables(folder):
    """Read every table in a plain Parquet folder as a list of dictionaries."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SPECS
    }


def student_request(
    request_id, action, student_id=None, name=None, group=None, new_id=None
):
    return request_id, action, student_id, new_id, name, group, None, SENT_AT


def group_request(
    request_id, action, group_id=None, name=None, new_id=None, counter=None
):
    return (
        request_id,
        action,
        group_id,
        new_id,
        name,
        counter,
        counter is not None,
        SENT_AT,
    )


def timestamp_at_minute(minutes):
    """Return a timestamp ``minutes`` after a base time well before the default restore points."""
    return datetime(2024, 9, 1) + timedelta(minutes=minutes)


# This log is consistent through entry 6, has gaps from entry 7 and conflicts at entry 11.
LOG_WITH_GAPS = [
    (log_id, *entry, timestamp_at_minute(log_id))
    for log_id, entry in enumerate(
        [
            ("INSERT", 1, None, "Ana", 1),
            ("INSERT", 2, None, "Ben", 2),
            ("INSERT", 3, None, "Cy", 1),
            ("UPDATE", 1, 1, "Ana B", 1),
            ("UPDATE", 20, 2, "Ben", 3),
            ("DELETE", None, 3, "Cy", 1),
            ("UPDATE", 3, 3, "Ghost", 1),
            ("INSERT", 2, None, "Dee", 2),
            ("UPDATE", 31, 30, "Phantom", 1),
            ("UPDATE", 31, 31, "Phantom 2", 1),
            ("INSERT", 1, None, "Double", 1),
        ],
        start=1,
    )
]


class _RandomValueGenerator(random.Random):
    """Samples values from low-cardinality pools so that duplicates are frequent."""

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def key(self, upper_bound=60):
        """Return a skewed key: a third of all samples are the same hot key."""
        edge_keys = [0, -7, 2**53 + 1, 2**53 + 2, 2**62]
        return (
            1
            if self.random() < 1 / 3
            else self.choice([*range(2, upper_bound), *edge_keys])
        )

    def name(self, invalid_rate=0.1):
        return self.choice(
            INVALID_NAMES if self.random() < invalid_rate else VALID_NAMES
        )

    def group_name(self):
        return (
            self.name()
            if self.random() < 0.5
            else f"{self.choice('gG')}{self.randrange(25)}"
        )

    def action(self, *extra_actions):
        valid_actions = [
            "INSERT",
            "INSERT",
            "UPDATE",
            "UPDATE",
            "UPDATE",
            "DELETE",
            *extra_actions,
        ]
        return self.choice(INVALID_ACTIONS if self.random() < 0.05 else valid_actions)

    def time(self):
        random_time = datetime(2024, 9, 1) + timedelta(hours=self.randrange(5_800))
        return self.choice(EDGE_TIMES) if self.random() < 0.4 else random_time

    def amount(self):
        return self.maybe(Decimal(self.choice(AMOUNTS)), 0.1)

    def id_pair(self):
        """Return the old and new id for a change, independent of its action."""
        old_id = self.key()
        return self.maybe(old_id), self.maybe(
            old_id if self.random() < 0.6 else self.key()
        )

    def unchecked_student(self, student_id):
        return student_id, self.maybe(self.name()), self.maybe(self.key(14))

    def numbers(self, count):
        return self.sample(range(-20, 2_000), count)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return self.sample(rows, len(rows))


def _generate_log_line(rng, log_ids):
    fields = [
        str(rng.choice([*log_ids[:5], *range(3_000, 3_060)])),
        rng.action(),
        str(rng.maybe(rng.key()) or ""),
        str(rng.maybe(rng.key(), 0.5) or ""),
        rng.choice([rng.name(), "50%0A\r\n\t"]),
        str(rng.key(14)),
        rng.time().strftime("%d/%m/%y %H:%M:%S.%f") + "999",
    ]
    bad_numbers = [
        "",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "-",
        "9" * 19,
        "١",
        "007",
        "-" + "9" * 18,
    ]
    bad_dates = ["", "29/02/25 00:00:00", "29/02/24 23:59:59", "01/13/25 00:00:00"]
    bad_dates += [
        "01/01/25 24:00:00",
        "01/01/25 23:59:60",
        "1/1/25 00:00:00",
        "31/12/99 00:00:00",
    ]
    corruption_draw = rng.random()
    if corruption_draw < 0.15:
        fields[rng.choice([0, 2, 3, 5])] = rng.choice(bad_numbers)
    elif corruption_draw < 0.3:
        fields[6] = (date := rng.choice(bad_dates)) and f"{date}.000000000"
    elif corruption_draw < 0.4:
        line = "|".join(fields)
        return rng.choice(
            [None, "", line + "\n", line + "|", line[:-4], line.rpartition("|")[0]]
        )
    return "|".join(fields)


def _generate_bulk_update(rng):
    """Generate students and log entries before, during and after a bulk UPDATE. Some ids change."""
    students, entries = [], []
    for student_id in range(1_000, 1_400, 10):
        old_id, name, group = None, "Ana", 1
        for days in (-1, 0, 0, 1, 2)[: rng.randint(2, 5)]:
            name = rng.name(0.2) if rng.random() < 0.5 else name
            group = rng.key(14) if rng.random() < 0.5 else group
            student_id += rng.random() < 0.3
            time = MASS_UPDATE_AT + timedelta(days=days)
            entries.append(
                (
                    "UPDATE" if old_id else "INSERT",
                    student_id,
                    old_id,
                    name,
                    group,
                    time,
                )
            )
            old_id = student_id
        students.append((student_id, name, group if rng.random() < 0.9 else 2))
    return students, [(log_id, *entry) for log_id, entry in enumerate(entries, 2_100)]


def generate_edge_case_tables(seed):
    """Generate rows for every table, with hot keys, ties, duplicates, nulls and chained id changes."""
    rng = _RandomValueGenerator(seed)
    students = [
        (key, rng.name(), rng.key(14)) for key in {rng.key() for _ in range(70)}
    ]
    log_ids = rng.numbers(400)
    mass_delete = [("DELETE", MASS_DELETE_AT)] * 25
    log_actions = mass_delete + [
        (rng.action(), rng.time()) for _ in log_ids[len(mass_delete) :]
    ]
    renumbered = [(key + 100, name, group) for key, name, group in students[:8]]
    roster = students[8:] + renumbered + [(200, "Newcomer", 1)]
    roster += [
        rng.unchecked_student(rng.maybe(rng.choice(roster)[0])) for _ in range(30)
    ]

    def make_request(request_id, upper_bound, *extra_actions):
        action = rng.maybe(rng.action(*extra_actions), 0.02)
        return (
            request_id,
            action,
            rng.maybe(rng.key(upper_bound), 0.4 if action == "INSERT" else 0.05),
        )

    def make_student_request(request_id):
        row = rng.unchecked_student(rng.maybe(rng.key(), 0.5))
        return (
            *make_request(request_id, 60, "MOVE", "LOOKUP"),
            *row,
            rng.maybe(rng.time()),
            SENT_AT,
        )

    def make_group_request(request_id):
        row = rng.maybe(rng.key(30), 0.6), rng.maybe(rng.group_name())
        counter = rng.choice([0, 0, 0, 5, None]), rng.random() < 0.3
        return *make_request(request_id, 30, "INSERT"), *row, *counter, SENT_AT

    def make_change(change_id):
        old, new = map(rng.unchecked_student, rng.id_pair())
        old = rng.choice(students) if rng.random() < 0.2 else old
        return change_id, rng.action(), *old, *new, rng.time()

    def make_pay_input():
        return (
            rng.maybe(rng.key()),
            rng.amount(),
            rng.maybe(Decimal(rng.choice(PERCENTS))),
        )

    updated_students, update_entries = _generate_bulk_update(
        _RandomValueGenerator(seed)
    )
    return {
        "students": students + updated_students,
        "study_groups": [
            (key, rng.group_name(), rng.randrange(-1, 5))
            for key in (0, 1, 2, 3, 5, 6, 7, 9, 10, 12, 16, 17, 2**53 + 1)
        ],
        "students_log": [
            (log_id, action, *rng.id_pair(), rng.name(), rng.key(14), time)
            for log_id, (action, time) in zip(log_ids, log_actions, strict=True)
        ]
        + update_entries,
        "mytable": [(key, rng.amount()) for key in {rng.key() for _ in range(70)}],
        "id_sequences": [(20, 11, 35), (25, 4, 30)],
        "student_requests": rng.with_copies(
            [make_student_request(n) for n in rng.numbers(400)]
        ),
        "group_requests": rng.with_copies(
            [make_group_request(n) for n in rng.numbers(200)]
        ),
        "value_requests": rng.with_copies(
            [
                (*make_request(n, 60, "EXPORT"), rng.amount(), SENT_AT)
                for n in rng.numbers(300)
            ]
        ),
        "student_changes": rng.with_copies([make_change(n) for n in rng.numbers(300)]),
        "student_roster": [
            (n, *row) for n, row in zip(rng.numbers(len(roster)), roster)
        ],
        "log_lines": [(n, _generate_log_line(rng, log_ids)) for n in rng.numbers(300)],
        "pay_inputs": rng.with_copies([make_pay_input() for _ in range(200)]),
    }
