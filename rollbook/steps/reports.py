"""Report names shared by multiple jobs."""

# The processing outcome of each request or row.
OUTCOMES = "outcomes"
# Rejected input records, with the rejection reason in ``status``.
QUARANTINE = "quarantine"
# The requests whose action the job does not handle.
SET_ASIDE = "set_aside"
# The entries that were appended to the log.
NEW_ENTRIES = "new_entries"
# The numbered statements of an exported script.
SCRIPT_STEPS = "steps"
