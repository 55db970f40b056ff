"""Outcome statuses for requests and log entries. Table specs define constraint violations."""

APPLIED = "applied"
ACCEPTED = "accepted"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

NOT_FOUND = "not_found"
DUPLICATE_ID = "duplicate_id"
DUPLICATE_NAME = "duplicate_name"

SKIPPED = "skipped"
UNKNOWN_ACTION = "unknown_action"

IGNORED = "ignored"
NO_MATCH = "no_match"
NULL_ID = "null_id"

REFUSED = "refused"
REVERTED = "reverted"
SUPERSEDED = "superseded"
HAS_STUDENTS = "has_students"
