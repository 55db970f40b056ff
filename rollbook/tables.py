"""Registry table definitions: schemas, constraints, error codes and error messages."""

from rollbook.spec import (
    ALLOWED_VALUES,
    FOREIGN_KEY,
    INITIAL_VALUE,
    UNIQUE_KEY,
    UNIQUE_NAME,
    RejectionReason,
    TableSpec,
)
from rollbook.statuses import DUPLICATE_ID, DUPLICATE_NAME

MAX_NAME_BYTES = 20
MISSING_GROUP = "missing_group"

# Request actions supported in addition to INSERT, UPDATE and DELETE.
MOVE = "MOVE"
LOOKUP = "LOOKUP"
EXPORT = "EXPORT"

# The value table's name in exported statements.
EXPORT_NAME = "MyTable"
# Tables and columns that have a different name in SQL scripts.
SCRIPT_NAMES = {"mytable": EXPORT_NAME, "study_groups": "groups", "c_val": "C_VAL"}

STUDENTS = TableSpec(
    name="students",
    columns={"id": "bigint", "name": "string", "group_id": "bigint"},
    key="id",
    required=("name", "group_id"),
    max_bytes={"name": MAX_NAME_BYTES},
    foreign_key="group_id",
    sequence="next_student_id",
    refusals={
        FOREIGN_KEY: RejectionReason(
            MISSING_GROUP, -20001, "Exception: group_id does not exist"
        ),
        UNIQUE_KEY: RejectionReason(
            DUPLICATE_ID, -20001, "Student ID must be unique {id}"
        ),
    },
)

GROUPS = TableSpec(
    name="study_groups",
    columns={"id": "bigint", "name": "string", "c_val": "bigint"},
    key="id",
    required=("name", "c_val"),
    max_bytes={"name": MAX_NAME_BYTES},
    defaults={"c_val": 0},
    initial={"c_val": 0},
    unique_name="name",
    sequence="next_group_id",
    refusals={
        INITIAL_VALUE: RejectionReason(
            "nonzero_counter", -20002, "c_val must be 0 upon insertion"
        ),
        UNIQUE_KEY: RejectionReason(DUPLICATE_ID, -20001, "group_id must be unique"),
        UNIQUE_NAME: RejectionReason(
            DUPLICATE_NAME, -20001, "group_name must be unique"
        ),
    },
)

LOG = TableSpec(
    name="students_log",
    columns={
        "id": "bigint",
        "action": "string",
        "new_student_id": "bigint",
        "old_student_id": "bigint",
        "student_name": "string",
        "group_id": "bigint",
        "action_date": "timestamp_ntz",
    },
    key="id",
    required=("action", "student_name", "group_id", "action_date"),
    max_bytes={"student_name": MAX_NAME_BYTES},
    allowed={"action": ("INSERT", "UPDATE", "DELETE")},
    dated_by="action_date",
    refusals={ALLOWED_VALUES: RejectionReason("bad_action")},
)

VALUES = TableSpec(
    name="mytable",
    columns={"id": "bigint", "val": "decimal(18,2)"},
    key="id",
    sequence="next_mytable_id",
)

SEQUENCES = TableSpec(
    name="id_sequences",
    columns={
        "next_student_id": "bigint",
        "next_group_id": "bigint",
        "next_mytable_id": "bigint",
    },
)

# Tables carried over from one registry version to the next. All other tables are inputs.
STORED_TABLES = (STUDENTS, GROUPS, LOG, VALUES, SEQUENCES)

# The stored tables whose rows are looked up and updated by key.
KEYED_TABLES = (STUDENTS, GROUPS, VALUES)

STUDENT_REQUESTS = TableSpec(
    name="student_requests",
    columns={
        "request_no": "bigint",
        "action": "string",
        "id": "bigint",
        "new_id": "bigint",
        "name": "string",
        "group_id": "bigint",
        "as_of": "timestamp_ntz",
        "requested_at": "timestamp_ntz",
    },
    key="request_no",
    allowed={"action": ("INSERT", "UPDATE", "DELETE", MOVE, LOOKUP)},
)

GROUP_REQUESTS = TableSpec(
    name="group_requests",
    columns={
        "request_no": "bigint",
        "action": "string",
        "id": "bigint",
        "new_id": "bigint",
        "name": "string",
        "c_val": "bigint",
        "c_val_given": "boolean",
        "requested_at": "timestamp_ntz",
    },
    key="request_no",
    allowed={"action": ("INSERT", "UPDATE", "DELETE")},
)

VALUE_REQUESTS = TableSpec(
    name="value_requests",
    columns={
        "request_no": "bigint",
        "action": "string",
        "id": "bigint",
        "val": "decimal(18,2)",
        "requested_at": "timestamp_ntz",
    },
    key="request_no",
    allowed={"action": ("INSERT", "UPDATE", "DELETE", EXPORT)},
)

STUDENT_CHANGES = TableSpec(
    name="student_changes",
    columns={
        "change_no": "bigint",
        "action": "string",
        "old_id": "bigint",
        "old_name": "string",
        "old_group_id": "bigint",
        "new_id": "bigint",
        "new_name": "string",
        "new_group_id": "bigint",
        "changed_at": "timestamp_ntz",
    },
    key="change_no",
)

ROSTER = TableSpec(
    name="student_roster",
    columns={
        "line_no": "bigint",
        "id": "bigint",
        "name": "string",
        "group_id": "bigint",
    },
    key="line_no",
    required=("id", "name", "group_id"),
    max_bytes={"name": MAX_NAME_BYTES},
    foreign_key="group_id",
    refusals={FOREIGN_KEY: STUDENTS.refusal(FOREIGN_KEY)},
)

LOG_LINES = TableSpec(
    name="log_lines", columns={"line_no": "bigint", "line": "string"}, key="line_no"
)

PAY_INPUTS = TableSpec(
    name="pay_inputs",
    columns={
        "employee_id": "bigint",
        "monthly_salary": "decimal(18,2)",
        "bonus_percent": "decimal(7,2)",
    },
)

INPUT_TABLES = (
    STUDENT_REQUESTS,
    GROUP_REQUESTS,
    VALUE_REQUESTS,
    STUDENT_CHANGES,
    ROSTER,
    LOG_LINES,
    PAY_INPUTS,
)
