"""Maps each deterministic job to its reference implementation: DuckDB SQL or a serial function."""

from datetime import datetime
from functools import partial

from rollbook.plans import (
    activity,
    activity_sql,
    audit,
    audit_sql,
    changelog,
    changelog_sql,
    examples,
    groups,
    groups_sql,
    history,
    history_sql,
    pay,
    pay_sql,
    registry_session,
    repair,
    restore,
    restore_sql,
    roster,
    roster_sql,
    scripts,
    scripts_sql,
    sequences,
    sequences_sql,
    sql_access,
    sql_access_sql,
    storage,
    storage_sql,
    students,
    students_sql,
    undo,
    undo_sql,
    values,
    values_sql,
)
from rollbook.streaming import changes, changes_sql, requests, requests_sql
from tests import serial
from tests.datasets import read_tables
from tests.support import connect_duckdb

EXPECTED = {
    values.fill_random_values: values_sql.RANDOM_VALUES,
    values.parity_balance: values_sql.PARITY_BALANCE,
    values.export_requested_inserts: values_sql.REQUESTED_INSERT_STATEMENTS,
    values.insert_values: values_sql.INSERT_OUTCOMES,
    values.update_values: values_sql.UPDATE_OUTCOMES,
    values.delete_values: values_sql.DELETE_OUTCOMES,
    values.apply_value_requests: values_sql.VALUES_AFTER_REQUESTS,
    values.value_session_transcript: values_sql.SESSION_TRANSCRIPT,
    values.truncate_fractional_values: values_sql.TRUNCATED_VALUES,
    values.delete_odd_values: values_sql.EVEN_OR_NULL_VALUES,
    pay.annual_compensation: pay_sql.ANNUAL_COMPENSATION,
    pay.compensation_totals: pay_sql.COMPENSATION_TOTALS,
    sql_access.call_sql_functions: sql_access_sql.FUNCTION_RESULTS,
    sql_access.call_sql_restore: sql_access_sql.STUDENTS_WITH_GROUPS_AS_OF,
    groups.load_groups: serial.load_groups,
    groups.apply_group_requests: serial.apply_group_requests,
    groups.delete_groups_keep_students: groups_sql.DELETIONS_WITH_ORPHANS,
    groups.cascade_delete_groups: groups_sql.ROWS_AFTER_CASCADE,
    groups.recount_groups: groups_sql.RECOUNTED_GROUPS,
    groups.maintain_group_counts: groups_sql.ADJUSTED_COUNTERS,
    groups.merge_duplicate_groups: groups_sql.GROUP_MERGES,
    students.load_students: students_sql.LOAD_OUTCOMES,
    students.load_groups_then_students: serial.load_groups_then_students,
    students.update_students: students_sql.UPDATE_OUTCOMES,
    students.move_students_by_name: students_sql.STUDENTS_AFTER_MOVES,
    students.delete_students_and_recount: students_sql.GROUPS_AFTER_DELETES,
    students.apply_student_requests: serial.apply_student_requests,
    students.renumber_students: students_sql.RENUMBERED_STUDENTS,
    students.merge_student_changes: students_sql.MERGED_STUDENTS,
    students.rehome_orphans: students_sql.ORPHAN_REASSIGNMENTS,
    students.lookup_students: students_sql.LOOKUP_RESULTS,
    students.export_students_script: students_sql.INSERT_STATEMENTS,
    scripts.export_registry_script: scripts_sql.DUMPED_STATEMENTS,
    registry_session.run_registry_session: serial.run_registry_session,
    roster.check_roster_primary_key: roster_sql.PRIMARY_KEY_VIOLATIONS,
    roster.upsert_roster: roster_sql.UPSERTED_STUDENTS,
    roster.capture_roster_changes: roster_sql.DIFFERENCE_ENTRIES,
    roster.capture_roster_id_changes: roster_sql.DIFFERENCE_ENTRIES_WITH_ID_CHANGES,
    roster.detect_roster_id_changes: roster_sql.ID_CHANGES,
    changelog.write_students_log: changelog_sql.ENTRIES_FOR_CHANGES,
    changelog.import_log_lines: changelog_sql.IMPORT_OUTCOMES,
    changelog.store_log_by_day: changelog_sql.LOG_WITH_DAYS,
    storage.store_in_buckets: storage_sql.KEYED_ROWS,
    storage.store_in_key_ranges: storage_sql.KEYED_ROWS,
    examples.trim_after_restore: changelog_sql.TRIMMED_LOG,
    examples.compact_old_history: changelog_sql.COMPACTED_LOG,
    changelog.catch_up_log: changelog_sql.CATCH_UP_ENTRIES,
    changelog.mend_log: changelog_sql.REPAIRED_LOG,
    changelog.restore_correction_entries: changelog_sql.CORRECTION_ENTRIES,
    changelog.export_redo_script: changelog_sql.REDO_SCRIPT,
    changelog.filter_log_entries: changelog_sql.ID_REMOVAL_ENTRIES,
    restore.restore_as_of: restore_sql.STUDENTS_AS_OF,
    restore.restore_students: partial(
        serial.restore_students, until=datetime(2025, 2, 8, 17, 8, 39, 726561)
    ),
    restore.restore_first_conflict: serial.restore_first_conflict,
    restore.restore_until_conflict: serial.restore_until_conflict,
    restore.replay_log_outcomes: serial.replay_log_outcomes,
    restore.roll_forward_restore: restore_sql.ROLLED_FORWARD_STUDENTS,
    restore.monthly_student_snapshots: restore_sql.MONTHLY_SNAPSHOTS,
    undo.undo_recent_changes: undo_sql.STUDENTS_AFTER_UNDO,
    examples.reinstate_february_delete: undo_sql.REINSTATEMENTS,
    examples.revert_december_update: partial(
        serial.revert_mass_update, moment=datetime(2024, 12, 2, 3, 15)
    ),
    examples.tidy_names_and_small_groups: serial.tidy_names_and_small_groups,
    examples.purge_unlisted_students: serial.purge_unlisted_students,
    repair.repair_registry: serial.repair_registry,
    undo.export_undo_script: undo_sql.UNDO_SCRIPT,
    history.group_sizes_as_of: history_sql.GROUP_SIZES_AS_OF,
    history.daily_group_sizes: history_sql.DAILY_GROUP_SIZES,
    history.student_versions: history_sql.STUDENT_VERSIONS,
    history.lookup_students_as_of: history_sql.AS_OF_LOOKUP_RESULTS,
    history.net_changes_between: history_sql.NET_CHANGES,
    history.group_transfer_flows: history_sql.TRANSFER_FLOWS,
    history.trace_student_ids: history_sql.LINEAGES,
    history.linked_id_clusters: history_sql.ID_CLUSTERS,
    audit.check_request_rules: audit_sql.REQUEST_RULE_VIOLATIONS,
    audit.check_requested_keys: audit_sql.CONFLICTING_INSERTS,
    audit.check_group_renames: audit_sql.CONFLICTING_RENAMES,
    audit.find_orphan_students: audit_sql.ORPHANS,
    audit.audit_log_gaps: audit_sql.LOG_GAPS,
    audit.audit_change_feed: audit_sql.INCONSISTENT_CHANGES,
    audit.reconcile_students_with_log: audit_sql.TABLE_LOG_MISMATCHES,
    audit.diverging_id_ranges: audit_sql.DIVERGING_ID_RANGES,
    audit.registry_integrity_report: audit_sql.INTEGRITY_REPORT,
    sequences.sequence_clash_report: sequences_sql.SEQUENCE_COLLISIONS,
    sequences.advance_sequences: sequences_sql.ADVANCED_SEQUENCES,
    activity.find_mass_changes: activity_sql.MASS_CHANGES,
    requests.stream_load_students: requests_sql.ACCEPTED_STUDENTS,
    requests.stream_load_groups: serial.stream_load_groups,
    requests.stream_apply_student_requests: serial.stream_apply_student_requests,
    requests.stream_import_log_lines: requests_sql.IMPORTED_ENTRIES,
    requests.stream_parity_balance: requests_sql.FINAL_PARITY,
    changes.stream_current_students: changes_sql.CURRENT_STUDENTS,
    changes.stream_merge_students: changes_sql.STUDENTS_AFTER_CHANGES,
    changes.stream_group_counts: changes_sql.GROUP_COUNTERS,
    changes.stream_hourly_changes: changes_sql.HOURLY_CHANGES,
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def expected_result(job, folder):
    """Return the expected rows and schema (SQL references only) of ``job`` on a plain folder."""
    reference = EXPECTED[job]
    if callable(reference):
        return list(reference(read_tables(folder))), None
    with connect_duckdb(folder) as connection:
        relation = connection.sql(reference)
        dtypes = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in map(str.lower, map(str, relation.types))
        ]
        return relation.fetchall(), list(zip(relation.columns, dtypes, strict=True))


def expected_rows(job, folder):
    return expected_result(job, folder)[0]
