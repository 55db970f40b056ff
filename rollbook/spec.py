"""Declarative table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from rollbook.statuses import DUPLICATE_ID, DUPLICATE_NAME

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
ALLOWED_VALUES = "allowed_values"
INITIAL_VALUE = "initial_value"
FOREIGN_KEY = "foreign_key"
UNIQUE_KEY = "unique_key"
UNIQUE_NAME = "unique_name"


@dataclass(frozen=True)
class RejectionReason:
    """The error reported for a constraint violation. ``message`` may use ``{column}`` fields."""

    status: str
    code: int | None = None
    message: str | None = None


DEFAULT_REJECTION_REASONS = {
    NOT_NULL: RejectionReason("null_value"),
    MAX_LENGTH: RejectionReason("too_long"),
    ALLOWED_VALUES: RejectionReason("bad_value"),
    INITIAL_VALUE: RejectionReason("bad_initial_value"),
    FOREIGN_KEY: RejectionReason("missing_parent"),
    UNIQUE_KEY: RejectionReason(DUPLICATE_ID),
    UNIQUE_NAME: RejectionReason(DUPLICATE_NAME),
}


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table.

    Attributes:
        name: The table's name, which is also the stem of its Parquet file or directory.
        columns: Column names and their Spark SQL types, in order.
        key: The primary key column. In a feed, rows with the same key are duplicates.
        required: Columns that must not be null or an empty string.
        max_bytes: Maximum lengths of string columns, in UTF-8 bytes.
        allowed: The allowed values for each constrained column.
        defaults: Default values for columns that an insert omits.
        initial: Values that an insert must supply. Updates do not modify these columns.
        foreign_key: The column that must reference a row of the parent table.
        unique_name: A string column with a case-insensitive unique constraint.
        sequence: The column of the sequences table that holds this table's next id.
        dated_by: The timestamp column used to partition the table by day.
        refusals: Table-specific overrides of the default rejection reasons, keyed by rule.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[object, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    initial: Mapping[str, object] = field(default_factory=dict)
    foreign_key: str | None = None
    unique_name: str | None = None
    sequence: str | None = None
    dated_by: str | None = None
    refusals: Mapping[str, RejectionReason] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def payload(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name != self.key]

    def extended(self, column: str, data_type: str = "bigint") -> TableSpec:
        """Return a copy of this spec with an additional column."""
        return replace(self, columns={**self.columns, column: data_type})

    def refusal(self, rule: str) -> RejectionReason:
        """Return this table's rejection reason for a violation of ``rule``."""
        return self.refusals.get(rule, DEFAULT_REJECTION_REASONS[rule])
